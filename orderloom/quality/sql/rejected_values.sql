-- uses: readable_times, readable_amounts
WITH times AS (
    SELECT 'shop_orders' AS table_name, column_name, order_id, raw_value,
        if(column_name = 'order_purchase_timestamp', 'row_dropped', 'set_null') AS effect
    FROM shop_orders UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ))
), amounts (table_name, column_name, order_id, raw_value, effect) AS (
    SELECT 'order_items', 'price', order_id, price, 'set_zero' FROM order_items
    UNION ALL
    SELECT 'order_items', 'freight_value', order_id, freight_value, 'set_zero' FROM order_items
    UNION ALL
    SELECT 'order_payments', 'payment_value', order_id, payment_value, 'set_zero'
    FROM order_payments
)
SELECT *, count(*) AS n_rows
FROM (
    SELECT * FROM times ANTI JOIN readable_times ON raw = raw_value
    WHERE raw_value IS NOT NULL OR effect = 'row_dropped'
    UNION ALL
    SELECT * FROM amounts ANTI JOIN readable_amounts ON raw = raw_value
)
GROUP BY ALL
