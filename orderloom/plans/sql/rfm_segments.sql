-- uses: buyers
SELECT customer_unique_id, RFM_score, RFM_segment FROM buyers
