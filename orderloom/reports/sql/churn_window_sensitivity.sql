-- uses: buyers
SELECT window_days, count(*) AS total_customers,
    count(*) FILTER (recency_days > window_days) AS churned_customers,
    churned_customers / total_customers AS churn_rate,
    sum(if(recency_days > window_days, 0, value_if_active)::DECIMAL(38, 2))::DOUBLE
        AS total_clv_projected
FROM (SELECT *, unnest([30, 60, 90, 120, 180, 270, 365]) AS window_days FROM buyers)
GROUP BY window_days
