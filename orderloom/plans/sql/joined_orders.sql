-- uses: clean_orders, exact_revenue
SELECT o.*,
    customer_unique_id,
    coalesce(order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false)
        AS is_valid_sale,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
    year(order_purchase_timestamp)::INTEGER AS order_year,
    month(order_purchase_timestamp)::INTEGER AS order_month,
    coalesce(r.order_revenue, 0) AS order_revenue,
    coalesce(n_items, 0) AS n_items,
    coalesce(customer_city, 'unknown') AS customer_city,
    coalesce(customer_state, 'unknown') AS customer_state,
    repeat('0', greatest(5 - length(customer_zip_code_prefix), 0))
        || customer_zip_code_prefix AS zip
FROM clean_orders o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN exact_revenue r ON r.order_id = o.order_id
