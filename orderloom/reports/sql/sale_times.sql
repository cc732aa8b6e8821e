-- uses: sales
-- Each buyer's distinct sale times with their neighbours.
SELECT *, lag(sold_at) OVER in_order AS previous_at, lead(sold_at) OVER in_order AS next_at
FROM (
    SELECT DISTINCT customer_unique_id, sold_at, snapshot
    FROM sales
    WHERE customer_unique_id IS NOT NULL
)
WINDOW in_order AS (PARTITION BY customer_unique_id ORDER BY sold_at)
