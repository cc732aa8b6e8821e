-- uses: sales
WITH moments AS (SELECT TIMESTAMP '2023-12-31 23:59:59' AS moment)
SELECT * EXCLUDE (moment, recency_rank, frequency_rank, monetary_rank, value_if_active)
    REPLACE (monetary::DOUBLE AS monetary)
FROM (${buyers_at_moments})
