-- uses: sales
-- The customer table at every month's end, and in the last month at the snapshot.
WITH months AS (
    SELECT max(sold_at) AS snapshot,
        unnest(generate_series(date_trunc('month', min(sold_at)), max(sold_at), INTERVAL 1 MONTH))
            AS first_day
    FROM sales
), moments AS (
    SELECT least(first_day + INTERVAL 1 MONTH - INTERVAL 1 SECOND, snapshot) AS moment FROM months
)
SELECT *, strftime(moment, '%Y-%m') AS as_of_month FROM (${buyers_at_moments})
