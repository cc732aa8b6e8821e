-- uses: sales
WITH months AS (
    SELECT order_year_month, date_trunc('month', sold_at) AS first_day,
        sum(order_revenue) AS amount, count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_unique_id) AS unique_customers
    FROM sales
    GROUP BY ALL
)
SELECT m.order_year_month, m.amount::DOUBLE AS total_sales, m.total_orders, m.unique_customers,
    m.amount::DOUBLE / m.total_orders AS avg_order_value,
    (m.amount - earlier.amount)::DOUBLE / nullif(earlier.amount, 0)::DOUBLE AS growth
FROM months m LEFT JOIN months earlier ON earlier.first_day + INTERVAL 1 MONTH = m.first_day
