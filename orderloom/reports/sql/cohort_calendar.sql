-- uses: cohort_sales
-- Every month offset that each cohort has reached by the snapshot.
SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size,
    unnest(generate_series(0, date_diff('month', min(first_at), max(snapshot))))::INTEGER
        AS cohort_index
FROM cohort_sales
GROUP BY cohort_month
