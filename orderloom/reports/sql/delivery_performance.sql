-- uses: sales
WITH deliveries AS (
    SELECT DISTINCT order_id, customer_state, order_year_month,
        date_sub('day', sold_at, order_delivered_customer_date) AS days_taken,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM sales
    WHERE order_delivered_customer_date >= sold_at
)
SELECT customer_state, order_year_month, count(*) AS n_delivered,
    count(*) FILTER (is_late) AS n_late, n_late / n_delivered AS late_rate,
    quantile_cont(days_taken, 0.5) AS median_days, quantile_cont(days_taken, 0.9) AS p90_days
FROM deliveries
GROUP BY customer_state, order_year_month
