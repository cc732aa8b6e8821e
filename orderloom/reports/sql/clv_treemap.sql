-- uses: buyers
SELECT RFM_segment, customer_state, count(*) AS n_customers, sum(monetary)::DOUBLE AS clv,
    clv / nullif(sum(sum(monetary)) OVER (PARTITION BY RFM_segment), 0)::DOUBLE AS share
FROM buyers
GROUP BY RFM_segment, customer_state
