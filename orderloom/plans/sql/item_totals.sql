-- uses: exact_revenue
SELECT order_id, items_total::DOUBLE AS items_total, freight_total::DOUBLE AS freight_total,
    n_items, (items_total + freight_total)::DOUBLE AS item_revenue
FROM exact_revenue
WHERE n_item_rows > 0
