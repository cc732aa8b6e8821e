-- uses: buyers
SELECT sum(is_churned::INTEGER)::BIGINT AS churned_customers,
    count(*) - churned_customers AS active_customers,
    count(*) AS total_customers,
    churned_customers / total_customers AS churn_rate
FROM buyers
