-- uses: sales
SELECT CASE grouping(order_year, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total'
    END AS level,
    order_year, order_month, sum(order_revenue)::DOUBLE AS total_sales,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    total_sales / total_orders AS avg_order_value
FROM sales
GROUP BY ROLLUP (order_year, order_month)
HAVING count(*) > 0
