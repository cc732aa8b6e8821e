-- uses: categorized_lines, buyers
SELECT RFM_segment,
    row_number() OVER (PARTITION BY RFM_segment ORDER BY sum(price) DESC, category)::INTEGER
        AS position,
    category, sum(price)::DOUBLE AS item_sales, count(DISTINCT customer_unique_id) AS n_customers
FROM categorized_lines
JOIN (SELECT DISTINCT order_id, customer_unique_id FROM sales) USING (order_id)
JOIN buyers USING (customer_unique_id)
GROUP BY RFM_segment, category
QUALIFY position <= 5
