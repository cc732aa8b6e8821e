-- uses: sold_lines, buyers
WITH timed AS (
    SELECT *, try_cast(regexp_extract(
        shipping_limit_date,
        '^[\s\v]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?)[\s\v]*$',
        1
    ) AS TIMESTAMP) AS due
    FROM sold_lines
    WHERE seller_id IS NOT NULL
), trade AS (
    SELECT seller_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
        sum(price)::DOUBLE AS item_sales,
        avg((order_delivered_carrier_date > due)::INTEGER) AS late_handover_rate
    FROM timed
    GROUP BY seller_id
), audience AS (
    SELECT seller_id, count(DISTINCT customer_unique_id) AS persons,
        count(DISTINCT customer_unique_id) FILTER (is_churned) / persons AS churn_rate
    FROM timed JOIN sales USING (order_id) JOIN buyers USING (customer_unique_id)
    GROUP BY seller_id
)
SELECT seller_id, coalesce(seller_state, 'unknown') AS seller_state, n_lines, n_orders, item_sales,
    late_handover_rate, coalesce(persons, 0) AS n_customers, churn_rate
FROM trade LEFT JOIN audience USING (seller_id) LEFT JOIN sellers USING (seller_id)
