-- uses: sales
SELECT row_number() OVER (ORDER BY sum(order_revenue) DESC, customer_state)::INTEGER AS position,
    customer_state, sum(order_revenue)::DOUBLE AS total_sales
FROM sales
GROUP BY customer_state
QUALIFY position <= 10
