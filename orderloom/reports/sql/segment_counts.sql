-- uses: buyers
SELECT RFM_segment, count(*) AS n_customers,
    row_number() OVER (ORDER BY count(*) DESC, RFM_segment)::INTEGER AS position
FROM buyers
GROUP BY RFM_segment
