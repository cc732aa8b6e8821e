-- uses: address_points
WITH sources (source_table, target_table, link_key) AS (
    SELECT 'shop_orders', 'shop_customers', customer_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_items', order_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_payments', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'shop_orders', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'shop_orders', order_id FROM order_payments
    UNION ALL SELECT 'shop_customers', 'geolocation',
        repeat('0', greatest(5 - length(customer_zip_code_prefix), 0)) || customer_zip_code_prefix
    FROM shop_customers
), targets (target_table, link_key, partners) AS (
    SELECT 'shop_customers', customer_id, count(*) FROM shop_customers GROUP BY 2
    UNION ALL SELECT 'order_items', order_id, count(*) FROM order_items GROUP BY 2
    UNION ALL SELECT 'order_payments', order_id, count(*) FROM order_payments GROUP BY 2
    UNION ALL SELECT 'shop_orders', order_id, count(*) FROM shop_orders GROUP BY 2
    UNION ALL SELECT 'geolocation', geolocation_zip_code_prefix, count(*) FROM address_points
    GROUP BY 2
), links (source_table, target_table) AS (
    VALUES ('shop_orders', 'shop_customers'), ('shop_orders', 'order_items'),
        ('shop_orders', 'order_payments'), ('order_items', 'shop_orders'),
        ('order_payments', 'shop_orders'), ('shop_customers', 'geolocation')
)
SELECT source_table, target_table, count(sources.source_table) AS n_rows,
    count(sources.source_table) - count(link_key) AS n_null_key,
    count(link_key) - count(partners) AS n_unmatched,
    count(*) FILTER (partners = 1) AS n_single,
    count(*) FILTER (partners > 1) AS n_multiple
FROM links
LEFT JOIN sources USING (source_table, target_table)
LEFT JOIN targets USING (target_table, link_key)
GROUP BY ALL
