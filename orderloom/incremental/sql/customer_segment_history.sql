-- uses: buyers_by_month
WITH numbered AS (
    SELECT *, max(as_of_month) OVER () AS last_month,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY moment)
            - row_number() OVER (
                PARTITION BY customer_unique_id, RFM_segment, is_churned ORDER BY moment
            ) AS run
    FROM buyers_by_month
)
SELECT customer_unique_id, min(as_of_month) AS from_month,
    nullif(max(as_of_month), last_month) AS to_month, RFM_segment, is_churned
FROM numbered
GROUP BY customer_unique_id, RFM_segment, is_churned, run, last_month
