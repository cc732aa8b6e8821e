-- uses: dim_customers_rfm
SELECT customer_unique_id, first_purchase_date, last_purchase_date, frequency, monetary,
    customer_state, recency_days, is_churned
FROM dim_customers_rfm
