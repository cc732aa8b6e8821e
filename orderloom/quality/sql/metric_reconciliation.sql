-- uses: kpi_summary, geo_sales, cohort_retention, churn_check
WITH checks (check_name, metric, actual) AS (
    SELECT 'state_sales', 'total_sales', coalesce(sum(total_sales::DECIMAL(38, 2)), 0)::DOUBLE
    FROM geo_sales
    UNION ALL SELECT 'customer_sales', 'total_sales', coalesce(sum(monetary), 0) FROM buyers
    UNION ALL SELECT 'state_orders', 'total_orders', coalesce(sum(total_orders), 0) FROM geo_sales
    UNION ALL SELECT 'customer_rows', 'unique_customers', count(*) FROM buyers
    UNION ALL SELECT 'cohort_sizes', 'unique_customers', coalesce(sum(cohort_size), 0)
    FROM cohort_retention WHERE cohort_index = 0
    UNION ALL SELECT 'customer_churn', 'churn_rate', churn_rate FROM churn_check
    UNION ALL SELECT 'state_mean_churn', 'churn_rate', avg(churn_rate) FROM geo_sales
)
SELECT check_name, value AS expected, actual,
    coalesce(abs(value - actual) < 0.0001, value IS NULL AND actual IS NULL) AS ok
FROM checks JOIN kpi_summary USING (metric)
