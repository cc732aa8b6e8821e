-- uses: fact_orders, dim_customers_rfm, cohort_retention, geo_sales, kpi_summary
SELECT 'loaded' AS stage, 'shop_orders' AS table_name, count(*) AS n_rows FROM shop_orders
UNION ALL SELECT 'loaded', 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'loaded', 'order_items', count(*) FROM order_items
UNION ALL SELECT 'loaded', 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'loaded', 'geolocation', count(*) FROM geolocation
UNION ALL SELECT 'loaded', 'products', count(*) FROM products
UNION ALL SELECT 'loaded', 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'dropped', 'shop_orders', count(*) - (SELECT count(*) FROM clean_orders)
    FROM shop_orders
UNION ALL SELECT 'multiplied', 'shop_orders', count(*) - (SELECT count(*) FROM clean_orders)
    FROM fact_orders
UNION ALL SELECT 'built', 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'built', 'dim_customers_rfm', count(*) FROM dim_customers_rfm
UNION ALL SELECT 'built', 'cohort_table', count(*) FROM cohort_retention
UNION ALL SELECT 'built', 'geo_sales', count(*) FROM geo_sales
UNION ALL SELECT 'built', 'kpi_summary', count(*) FROM kpi_summary
