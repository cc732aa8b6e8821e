-- uses: buyers
SELECT * EXCLUDE (moment, recency_rank, frequency_rank, monetary_rank, value_if_active)
    REPLACE (monetary::DOUBLE AS monetary)
FROM buyers
