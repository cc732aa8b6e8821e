-- uses: exact_revenue
SELECT order_id, items_total::DOUBLE AS items_total, freight_total::DOUBLE AS freight_total,
    n_items, payment_revenue::DOUBLE AS payment_revenue, order_revenue::DOUBLE AS order_revenue
FROM exact_revenue
