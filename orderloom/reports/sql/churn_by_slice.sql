-- uses: buyers
SELECT customer_state, RFM_segment, strftime(first_purchase_date, '%Y-%m') AS cohort_month,
    count(*) AS n_customers, count(*) FILTER (is_churned) AS churned_customers,
    churned_customers / n_customers AS churn_rate
FROM buyers
GROUP BY CUBE (customer_state, RFM_segment, cohort_month)
HAVING count(*) > 0
