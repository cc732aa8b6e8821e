-- uses: buyers
SELECT customer_state,
    row_number() OVER (
        PARTITION BY customer_state ORDER BY CLV_historical DESC, recency_days, customer_unique_id
    )::INTEGER AS position,
    customer_unique_id, RFM_segment, recency_days, CLV_historical
FROM buyers
WHERE is_churned
QUALIFY position <= 100
