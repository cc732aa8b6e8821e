-- uses: sales
SELECT order_year_month, coalesce(payment_type, 'unknown') AS payment_type,
    count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
    coalesce(sum(amount), 0)::DOUBLE AS net_amount,
    coalesce(sum(-amount) FILTER (amount < 0), 0)::DOUBLE AS refunded,
    avg(payment_installments) FILTER (payment_installments >= 1) AS avg_installments
FROM order_payments
JOIN (SELECT DISTINCT order_id, order_year_month FROM sales) USING (order_id)
LEFT JOIN readable_amounts ON raw = payment_value
GROUP BY ALL
