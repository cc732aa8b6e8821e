-- uses: state_sales
SELECT customer_state, avg_lat, avg_lng, total_sales
FROM state_sales
WHERE avg_lat IS NOT NULL AND avg_lng IS NOT NULL
