-- uses: sales
SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp,
    order_revenue::DOUBLE AS order_revenue, customer_state, customer_city
FROM sales
