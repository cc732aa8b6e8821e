-- uses: cohort_retention, geo_sales, kpi_summary
-- Every field of the three small tables, with its row's place in the published order.
WITH records AS (
    SELECT 'cohort_table' AS table_name, 'cohort_month' AS label_name, cohort_month AS label,
        row_number() OVER (ORDER BY cohort_month, cohort_index) AS place,
        ['cohort_index', 'n_customers', 'cohort_size', 'retention_rate'] AS names,
        [cohort_index, n_customers, cohort_size, retention_rate]::DOUBLE[] AS numbers
    FROM cohort_retention
    UNION ALL
    SELECT 'geo_sales', 'customer_state', customer_state,
        row_number() OVER (ORDER BY total_sales DESC, customer_state),
        ['total_sales', 'total_orders', 'unique_customers', 'avg_lat', 'avg_lng',
            'avg_order_value', 'churn_rate'],
        [total_sales, total_orders, unique_customers, avg_lat, avg_lng, avg_order_value, churn_rate]
    FROM geo_sales
    UNION ALL
    SELECT 'kpi_summary', 'metric', metric,
        list_position(['total_sales', 'total_orders', 'unique_customers', 'average_order_value',
            'churn_rate', 'avg_clv_historical', 'avg_clv_projected', 'churn_window_days'], metric),
        ['value'], [value]
    FROM kpi_summary
)
SELECT table_name, place::INTEGER AS position, label_name AS column_name,
    nullif(label, '') AS text_value, NULL::DOUBLE AS number_value
FROM records
UNION ALL
SELECT table_name, place::INTEGER, unnest(names), NULL, unnest(numbers) FROM records
