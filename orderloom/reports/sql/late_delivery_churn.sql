-- uses: sales, buyers
WITH first_orders AS (
    SELECT customer_unique_id, order_year_month AS cohort_month, sold_at,
        order_delivered_customer_date AS delivered_at, order_estimated_delivery_date AS promised_for
    FROM sales
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY sold_at, order_id) = 1
)
SELECT cohort_month,
    CASE
        WHEN delivered_at IS NULL OR promised_for IS NULL OR delivered_at < sold_at THEN 'unknown'
        WHEN delivered_at::DATE > promised_for::DATE THEN 'late'
        ELSE 'on_time'
    END AS first_delivery,
    count(*) AS n_customers,
    count(*) FILTER (last_purchase_date > sold_at) / count(*) AS repeat_rate,
    count(*) FILTER (is_churned) / count(*) AS churn_rate
FROM first_orders JOIN buyers USING (customer_unique_id)
GROUP BY ALL
