-- uses: joined_orders
SELECT *, order_purchase_timestamp AS sold_at, max(order_purchase_timestamp) OVER () AS snapshot
FROM joined_orders
WHERE is_valid_sale
