-- uses: latest_updates
WITH shop_orders AS (SELECT * FROM latest_updates)
SELECT order_id, update_id, changed_at, customer_id, order_status,
    moment AS order_purchase_timestamp,
    coalesce(order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false)
        AS is_valid_sale,
    n_updates
FROM latest_updates u LEFT JOIN (${readable_times}) ON raw = u.order_purchase_timestamp
