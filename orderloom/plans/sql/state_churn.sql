-- uses: buyers
SELECT customer_state, round_even(avg(is_churned::INTEGER) * 10000, 0) / 10000 AS churn_rate
FROM buyers
GROUP BY customer_state
