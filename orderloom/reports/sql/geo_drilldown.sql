-- uses: sales
SELECT if(customer_city IS NULL, 'state', 'city') AS level, customer_state, customer_city,
    sum(order_revenue)::DOUBLE AS total_sales,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    total_sales / nullif(
        sum(sum(order_revenue)) OVER (PARTITION BY if(customer_city IS NULL, NULL, customer_state)),
        0
    )::DOUBLE AS share_of_parent
FROM sales
GROUP BY customer_state, ROLLUP (customer_city)
