-- uses: sales
SELECT order_id, product_id, seller_id, shipping_limit_date, order_year_month,
    order_delivered_carrier_date,
    coalesce(prices.amount, 0) AS price, coalesce(freights.amount, 0) AS freight
FROM order_items i
JOIN (
    SELECT DISTINCT order_id, order_year_month, order_delivered_carrier_date FROM sales
) USING (order_id)
LEFT JOIN readable_amounts prices ON prices.raw = i.price
LEFT JOIN readable_amounts freights ON freights.raw = i.freight_value
