WITH shop_orders AS (SELECT DISTINCT * FROM shop_orders)
SELECT sold_at::DATE AS sale_date, customer_state, sum(order_revenue)::DOUBLE AS total_sales,
    count(DISTINCT order_id) AS total_orders
FROM (${sales})
GROUP BY ALL
