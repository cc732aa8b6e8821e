-- uses: categorized_lines
SELECT category, order_year_month, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    sum(price)::DOUBLE AS item_sales, sum(freight)::DOUBLE AS freight,
    item_sales / nullif(sum(sum(price)) OVER (PARTITION BY order_year_month), 0)::DOUBLE
        AS month_share
FROM categorized_lines
GROUP BY category, order_year_month
