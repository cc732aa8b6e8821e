-- uses: sale_times
SELECT order_year_month,
    CASE
        WHEN customer_unique_id IS NULL THEN 'unidentified'
        WHEN previous_at IS NULL THEN 'new'
        WHEN sold_at >= previous_at + INTERVAL 181 DAY THEN 'reactivated'
        ELSE 'returning'
    END AS buyer_type,
    sum(order_revenue)::DOUBLE AS total_sales,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers
FROM sales LEFT JOIN sale_times USING (customer_unique_id, sold_at)
GROUP BY ALL
