-- uses: cohort_calendar
SELECT cohort_month, cohort_index, max(cohort_size) AS cohort_size, sum(amount)::DOUBLE AS revenue,
    (sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY cohort_index))::DOUBLE
        AS cumulative_revenue,
    cumulative_revenue / max(cohort_size) AS value_per_customer
FROM (
    SELECT cohort_month, cohort_index, cohort_size, 0 AS amount FROM cohort_calendar
    UNION ALL
    SELECT cohort_month, cohort_index, NULL, order_revenue FROM cohort_sales
)
GROUP BY cohort_month, cohort_index
