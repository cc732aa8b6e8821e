-- uses: current_orders
WITH shop_orders AS (SELECT * FROM current_orders)
SELECT * FROM (${dim_customers_rfm})
