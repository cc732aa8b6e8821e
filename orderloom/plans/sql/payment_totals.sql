-- uses: exact_revenue
SELECT order_id, payment_revenue::DOUBLE AS payment_revenue
FROM exact_revenue
WHERE n_payment_rows > 0
