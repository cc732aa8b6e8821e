-- uses: sales, buyers
SELECT order_year_month, coalesce(RFM_segment, 'unidentified') AS RFM_segment,
    sum(order_revenue)::DOUBLE AS total_sales,
    coalesce(sum(order_revenue) FILTER (is_churned), 0)::DOUBLE AS churned_sales,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers
FROM sales LEFT JOIN buyers USING (customer_unique_id)
GROUP BY ALL
