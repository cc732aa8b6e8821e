-- uses: sales
WITH calendar AS (
    SELECT customer_state,
        unnest(generate_series(
            (SELECT min(sold_at)::DATE FROM sales), max(snapshot)::DATE, INTERVAL 1 DAY
        ))::DATE AS sale_date
    FROM sales
    GROUP BY customer_state
), days AS (
    SELECT c.customer_state, sale_date, coalesce(sum(order_revenue), 0) AS amount,
        count(DISTINCT order_id) AS total_orders
    FROM calendar c
    LEFT JOIN sales s ON s.customer_state = c.customer_state AND sold_at::DATE = sale_date
    GROUP BY ALL
)
SELECT customer_state, sale_date, amount::DOUBLE AS total_sales, total_orders,
    (sum(amount) OVER (in_order ROWS 6 PRECEDING))::DOUBLE AS sales_7d,
    (sum(amount) OVER (in_order ROWS 27 PRECEDING))::DOUBLE AS sales_28d
FROM days
WINDOW in_order AS (PARTITION BY customer_state ORDER BY sale_date)
