-- uses: buyers
SELECT customer_unique_id, recency_rank, frequency_rank, monetary_rank,
    R_score, F_score, M_score, RFM_score
FROM buyers
