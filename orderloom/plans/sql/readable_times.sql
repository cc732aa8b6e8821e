-- Every readable time text of the order export, with its value.
SELECT raw, try_cast(regexp_replace(raw, '^[\s\v]+|[\s\v]+$', '', 'g') AS TIMESTAMP) AS moment
FROM (
    SELECT DISTINCT unnest([
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ]) AS raw
    FROM shop_orders
)
WHERE regexp_full_match(raw, '[\s\v]*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?[\s\v]*')
    AND year(moment) > 0
