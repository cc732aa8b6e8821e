-- uses: readable_amounts
WITH billed AS (
    SELECT order_id, sum(price.amount) AS prices, sum(freight.amount) AS freights,
        count(order_item_id) AS positions, count(*) AS n_item_rows
    FROM order_items i
    LEFT JOIN readable_amounts price ON price.raw = i.price
    LEFT JOIN readable_amounts freight ON freight.raw = i.freight_value
    GROUP BY order_id
), paid AS (
    SELECT order_id, sum(amount) AS payments, count(*) AS n_payment_rows
    FROM order_payments LEFT JOIN readable_amounts ON raw = payment_value
    GROUP BY order_id
)
SELECT order_id,
    coalesce(prices, 0) AS items_total,
    coalesce(freights, 0) AS freight_total,
    coalesce(positions, 0) AS n_items,
    coalesce(payments, 0) AS payment_revenue,
    CASE WHEN payments > 0 THEN payments ELSE items_total + freight_total END AS order_revenue,
    n_item_rows,
    n_payment_rows
FROM billed FULL JOIN paid USING (order_id)
