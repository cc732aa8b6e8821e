-- uses: state_sales, state_churn
SELECT * FROM state_sales LEFT JOIN state_churn USING (customer_state)
