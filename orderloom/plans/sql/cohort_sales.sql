-- uses: sales
SELECT *, strftime(first_at, '%Y-%m') AS cohort_month,
    date_diff('month', first_at, sold_at)::INTEGER AS cohort_index
FROM (
    SELECT *, min(sold_at) OVER (PARTITION BY customer_unique_id) AS first_at
    FROM sales
    WHERE customer_unique_id IS NOT NULL
)
