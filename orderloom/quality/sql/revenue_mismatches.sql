-- uses: exact_revenue
WITH figures AS (
    SELECT order_id, is_listed, n_item_rows, n_payment_rows,
        coalesce(items_total + freight_total, 0) AS billed, coalesce(payment_revenue, 0) AS paid
    FROM (SELECT DISTINCT order_id, true AS is_listed FROM shop_orders)
    FULL JOIN exact_revenue USING (order_id)
)
SELECT order_id,
    CASE
        WHEN is_listed IS NULL THEN 'no_order'
        WHEN n_item_rows IS NULL AND n_payment_rows IS NULL THEN 'no_rows'
        WHEN n_payment_rows IS NULL THEN 'no_payment'
        WHEN n_item_rows IS NULL THEN 'no_items'
        WHEN paid <= 0 THEN 'not_positive'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
    END AS issue,
    billed::DOUBLE AS item_revenue, paid::DOUBLE AS payment_revenue,
    (paid - billed)::DOUBLE AS difference
FROM figures
WHERE issue IS NOT NULL
