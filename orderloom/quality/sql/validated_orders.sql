-- uses: readable_times
WITH order_items AS (SELECT DISTINCT * FROM order_items),
order_payments AS (SELECT DISTINCT * FROM order_payments),
records AS (
    SELECT customer_id, count(*) AS n_records, min(customer_unique_id) AS person
    FROM (SELECT DISTINCT * FROM shop_customers)
    GROUP BY customer_id
)
SELECT order_id,
    CASE
        WHEN moment IS NULL THEN 'bad_time'
        WHEN n_records IS NULL THEN 'no_customer'
        WHEN n_records > 1 THEN 'conflicting_customer'
        WHEN person IS NULL THEN 'no_person'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'accepted', person, NULL) AS customer_unique_id,
    coalesce(order_revenue, 0)::DOUBLE AS order_revenue,
    coalesce(n_items, 0) AS n_items
FROM (SELECT DISTINCT * FROM shop_orders)
LEFT JOIN readable_times ON raw = order_purchase_timestamp
LEFT JOIN records USING (customer_id)
LEFT JOIN (${exact_revenue}) USING (order_id)
