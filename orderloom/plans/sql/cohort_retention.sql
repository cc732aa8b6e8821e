-- uses: cohort_sales
WITH sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM cohort_sales
    GROUP BY cohort_month
)
SELECT cohort_month, cohort_index, count(DISTINCT customer_unique_id) AS n_customers, cohort_size,
    round_even(n_customers / cohort_size * 10000, 0) / 10000 AS retention_rate
FROM cohort_sales JOIN sizes USING (cohort_month)
GROUP BY cohort_month, cohort_index, cohort_size
