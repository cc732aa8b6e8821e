-- uses: sales, buyers
SELECT (SELECT coalesce(sum(order_revenue), 0)::DOUBLE FROM sales) AS total_sales,
    (SELECT count(DISTINCT order_id) FROM sales) AS total_orders,
    count(*) AS unique_customers,
    (
        SELECT round_even(sum(order_revenue)::DOUBLE / count(DISTINCT order_id) * 100, 0) / 100
        FROM sales
    ) AS average_order_value,
    round_even(avg(is_churned::INTEGER) * 10000, 0) / 10000 AS churn_rate,
    round_even(sum(CLV_historical::DECIMAL(38, 2))::DOUBLE / count(*) * 100, 0) / 100
        AS avg_clv_historical,
    round_even(sum(CLV_projected::DECIMAL(38, 2))::DOUBLE / count(*) * 100, 0) / 100
        AS avg_clv_projected,
    180 AS churn_window_days
FROM buyers
