-- uses: readable_times
SELECT order_id, customer_id, order_status,
    purchase.moment AS order_purchase_timestamp,
    approval.moment AS order_approved_at,
    handover.moment AS order_delivered_carrier_date,
    delivery.moment AS order_delivered_customer_date,
    promise.moment AS order_estimated_delivery_date
FROM shop_orders o
JOIN readable_times purchase ON purchase.raw = o.order_purchase_timestamp
LEFT JOIN readable_times approval ON approval.raw = o.order_approved_at
LEFT JOIN readable_times handover ON handover.raw = o.order_delivered_carrier_date
LEFT JOIN readable_times delivery ON delivery.raw = o.order_delivered_customer_date
LEFT JOIN readable_times promise ON promise.raw = o.order_estimated_delivery_date
