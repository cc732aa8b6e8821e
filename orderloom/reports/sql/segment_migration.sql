-- uses: buyers
WITH moments AS (SELECT max(sold_at) - INTERVAL 90 DAY AS moment FROM sales),
pairs AS (
    SELECT coalesce(earlier.RFM_segment, 'none') AS from_segment,
        buyers.RFM_segment AS to_segment, count(*) AS n_customers
    FROM buyers LEFT JOIN (${buyers_at_moments}) earlier USING (customer_unique_id)
    GROUP BY ALL
)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_segment) AS share FROM pairs
