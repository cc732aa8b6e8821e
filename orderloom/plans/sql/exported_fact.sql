-- uses: fact_orders
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(customer_unique_id, '') AS customer_unique_id,
    nullif(order_status, '') AS order_status,
    if(is_valid_sale, 'True', 'False') AS is_valid_sale,
    strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
    nullif(customer_city, '') AS customer_city,
    nullif(customer_state, '') AS customer_state
)
FROM fact_orders
