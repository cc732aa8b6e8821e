-- uses: sale_times, buyers
SELECT customer_state, count(*) AS n_gaps, count(DISTINCT customer_unique_id) AS n_customers,
    quantile_cont(gap, 0.5) AS p50_days,
    quantile_cont(gap, 0.75) AS p75_days,
    quantile_cont(gap, 0.9) AS p90_days,
    count(*) FILTER (gap > 180) / count(*) AS share_over_window
FROM (
    SELECT customer_unique_id, customer_state, date_sub('day', previous_at, sold_at) AS gap
    FROM sale_times JOIN buyers USING (customer_unique_id)
    WHERE previous_at IS NOT NULL
)
GROUP BY ROLLUP (customer_state)
HAVING count(*) > 0
