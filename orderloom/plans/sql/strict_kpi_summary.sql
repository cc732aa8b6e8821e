-- The headline metrics with a 90-day churn window, counting only delivered and shipped orders.
WITH shop_orders AS (SELECT * FROM shop_orders WHERE order_status IN ('delivered', 'shipped')),
judged AS (SELECT recency_days > 90 AS is_lost, value_if_active FROM (${buyers}))
SELECT metric,
    CASE metric
        WHEN 'churn_window_days' THEN 90
        WHEN 'churn_rate' THEN (
            SELECT round_even(avg(is_lost::INTEGER) * 10000, 0) / 10000 FROM judged
        )
        WHEN 'avg_clv_projected' THEN (
            SELECT round_even(
                sum(if(is_lost, 0, value_if_active)::DECIMAL(38, 2))::DOUBLE / count(*) * 100, 0
            ) / 100
            FROM judged
        )
        ELSE value
    END AS value
FROM (${kpi_summary})
