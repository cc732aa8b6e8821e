-- uses: joined_orders, zip_centroids
SELECT order_id, customer_id, customer_unique_id, order_status, is_valid_sale,
    order_purchase_timestamp, order_year_month, order_year, order_month,
    order_revenue::DOUBLE AS order_revenue, n_items, customer_city, customer_state, lat, lng
FROM joined_orders LEFT JOIN zip_centroids ON zip = geolocation_zip_code_prefix
