-- uses: buyers
SELECT recency_days, frequency, RFM_segment, count(*) AS n_customers FROM buyers GROUP BY ALL
