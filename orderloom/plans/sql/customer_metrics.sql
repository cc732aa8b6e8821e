-- uses: dim_customers_rfm
SELECT customer_unique_id, first_purchase_date, last_purchase_date, frequency, monetary,
    customer_state, customer_city, recency_days, tenure_days, avg_order_value
FROM dim_customers_rfm
