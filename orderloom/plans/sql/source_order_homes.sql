-- uses: readable_times, dim_customers_rfm
-- A plain scan returns the rows in their stored order.
WITH listed AS (SELECT *, row_number() OVER () AS order_place FROM shop_orders),
records AS (SELECT *, row_number() OVER () AS record_place FROM shop_customers),
homes AS (
    SELECT customer_unique_id, order_id,
        coalesce(customer_state, 'unknown') AS customer_state,
        coalesce(customer_city, 'unknown') AS customer_city
    FROM listed
    JOIN readable_times ON raw = order_purchase_timestamp
    JOIN records USING (customer_id)
    WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY order_place, record_place
    ) = 1
)
SELECT h.*,
    h.customer_state <> d.customer_state OR h.customer_city <> d.customer_city AS home_differs
FROM homes h JOIN dim_customers_rfm d USING (customer_unique_id)
