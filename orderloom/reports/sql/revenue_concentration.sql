-- uses: buyers
WITH placed AS (
    SELECT monetary,
        ceil(
            100 * row_number() OVER (ORDER BY monetary DESC, customer_unique_id) / count(*) OVER ()
        )::INTEGER AS top_percent
    FROM buyers
)
SELECT top_percent, count(*) AS n_customers, sum(monetary)::DOUBLE AS revenue,
    min(monetary)::DOUBLE AS min_monetary,
    (sum(sum(monetary)) OVER (ORDER BY top_percent))::DOUBLE
        / nullif(sum(sum(monetary)) OVER (), 0)::DOUBLE AS cumulative_share
FROM placed
GROUP BY top_percent
