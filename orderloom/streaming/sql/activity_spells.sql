-- uses: sale_times
WITH numbered AS (
    SELECT customer_unique_id, sold_at,
        count(*) FILTER (sold_at >= previous_at + INTERVAL 181 DAY)
            OVER (PARTITION BY customer_unique_id ORDER BY sold_at) AS spell
    FROM sale_times
)
SELECT customer_unique_id, min(sold_at) AS spell_start, max(sold_at) AS spell_end,
    count(DISTINCT order_id) AS n_orders,
    if(spell_end + INTERVAL 181 DAY <= snapshot, spell_end + INTERVAL 181 DAY, NULL) AS churned_at
FROM numbered JOIN sales USING (customer_unique_id, sold_at)
GROUP BY customer_unique_id, spell, snapshot
