WITH texts AS (
    SELECT raw, regexp_replace(raw, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare
    FROM (
        SELECT DISTINCT unnest([
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date
        ]) AS raw
        FROM shop_orders
    )
), guesses AS (
    SELECT *, unnest([
        try_cast(bare AS TIMESTAMP),
        try_strptime(bare, '%d/%m/%Y %H:%M'),
        try_strptime(bare, '%m/%d/%Y %H:%M')
    ]) AS guess
    FROM texts
), fits AS (
    -- A format fits if some time, written in it, gives the text back.
    SELECT raw, guess, list_position([
        strftime(guess, '%Y-%m-%d %H:%M:%S'), strftime(guess, '%Y-%m-%dT%H:%M:%S'),
        strftime(guess, '%Y-%m-%dT%H:%M:%SZ'), strftime(guess, '%Y-%m-%d'),
        strftime(guess, '%d/%m/%Y %H:%M'), strftime(guess, '%m/%d/%Y %H:%M')
    ], bare) AS number
    FROM guesses
    WHERE year(guess) BETWEEN 1 AND 9999
), times AS (
    SELECT raw, min(number) AS number, arg_min(guess, number) AS moment
    FROM fits
    WHERE number IS NOT NULL
    GROUP BY raw
)
SELECT order_id, customer_id, order_status,
    purchase.moment AS order_purchase_timestamp,
    approval.moment AS order_approved_at,
    handover.moment AS order_delivered_carrier_date,
    delivery.moment AS order_delivered_customer_date,
    promise.moment AS order_estimated_delivery_date,
    purchase.number AS purchase_format
FROM shop_orders o
JOIN times purchase ON purchase.raw = o.order_purchase_timestamp
LEFT JOIN times approval ON approval.raw = o.order_approved_at
LEFT JOIN times handover ON handover.raw = o.order_delivered_carrier_date
LEFT JOIN times delivery ON delivery.raw = o.order_delivered_customer_date
LEFT JOIN times promise ON promise.raw = o.order_estimated_delivery_date
