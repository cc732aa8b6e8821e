-- uses: cohort_sales
SELECT order_id, customer_unique_id, order_year_month, order_revenue::DOUBLE AS order_revenue,
    cohort_month, cohort_index
FROM cohort_sales
