-- uses: sales, zip_centroids
SELECT customer_state,
    sum(order_revenue)::DOUBLE AS total_sales,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    median(lat) AS avg_lat,
    median(lng) AS avg_lng,
    round_even(total_sales / total_orders * 100, 0) / 100 AS avg_order_value
FROM sales LEFT JOIN zip_centroids ON zip = geolocation_zip_code_prefix
GROUP BY customer_state
