-- uses: buyers
SELECT customer_unique_id, recency_days, is_churned, CLV_historical, CLV_projected FROM buyers
