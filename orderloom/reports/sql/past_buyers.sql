-- uses: sales
-- The customer table of 181 days before the snapshot, with each buyer's sales since.
WITH moments AS (SELECT max(sold_at) - INTERVAL 181 DAY AS moment FROM sales),
later AS (
    SELECT customer_unique_id, sum(order_revenue) AS revenue
    FROM sales
    WHERE sold_at > snapshot - INTERVAL 181 DAY
    GROUP BY customer_unique_id
)
SELECT earlier.*, revenue IS NOT NULL AS has_returned, coalesce(revenue, 0) AS later_revenue
FROM (${buyers_at_moments}) earlier LEFT JOIN later USING (customer_unique_id)
