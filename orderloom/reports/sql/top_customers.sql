-- uses: buyers
SELECT row_number() OVER (ORDER BY CLV_historical DESC, customer_unique_id)::INTEGER AS position,
    customer_unique_id, customer_state, RFM_segment, frequency, is_churned,
    CLV_historical, CLV_projected
FROM buyers
QUALIFY position <= 100
