-- uses: customer_identity_groups
WITH shop_customers AS (
    SELECT customer_id, group_id AS customer_unique_id, customer_zip_code_prefix, customer_city,
        customer_state
    FROM shop_customers LEFT JOIN customer_identity_groups USING (customer_unique_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY group_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
            customer_city DESC NULLS LAST, customer_state DESC NULLS LAST
    )
)
SELECT * FROM (${dim_customers_rfm})
