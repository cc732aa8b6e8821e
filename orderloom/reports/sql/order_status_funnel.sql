-- uses: joined_orders
SELECT order_year_month, count(*) AS n_placed,
    count(order_approved_at) AS n_approved,
    count(order_delivered_carrier_date) AS n_shipped,
    count(order_delivered_customer_date) AS n_delivered,
    count(*) FILTER (is_valid_sale) AS n_valid,
    count(*) FILTER (order_status = 'canceled') AS n_canceled,
    count(*) FILTER (order_status = 'unavailable') AS n_unavailable,
    sum(if(order_status IN ('canceled', 'unavailable'), order_revenue, 0))::DOUBLE AS lost_revenue
FROM (SELECT DISTINCT ON (order_id) * FROM joined_orders)
GROUP BY order_year_month
