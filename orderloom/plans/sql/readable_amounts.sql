-- Every readable amount text of the items and payments, with its value in cents.
SELECT raw, try_cast(regexp_replace(raw, '[\s\v]', '', 'g') AS DECIMAL(19, 2)) AS amount
FROM (
    SELECT unnest([price, freight_value]) AS raw FROM order_items
    UNION
    SELECT payment_value FROM order_payments
)
WHERE regexp_full_match(raw, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
    AND (abs(amount) < 10000000000000000
        OR abs(amount) = 10000000000000000 AND regexp_matches(raw, '^[^1-9]*9'))
