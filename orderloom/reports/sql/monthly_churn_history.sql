-- uses: buyers_by_month
SELECT as_of_month, count(*) AS total_customers,
    count(*) FILTER (is_churned) AS churned_customers,
    churned_customers / total_customers AS churn_rate,
    count(*) FILTER (was_churned IS NULL) AS new_customers,
    count(*) FILTER (is_churned AND was_churned IS NOT true) AS newly_churned,
    count(*) FILTER (was_churned AND NOT is_churned) AS reactivated
FROM (
    SELECT *, lag(is_churned) OVER (PARTITION BY customer_unique_id ORDER BY moment) AS was_churned
    FROM buyers_by_month
)
GROUP BY as_of_month
