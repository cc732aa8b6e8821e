-- uses: buyers
SELECT RFM_segment, count(*) AS n_customers,
    sum(CLV_historical::DECIMAL(38, 2))::DOUBLE AS total_clv_historical,
    sum(CLV_projected::DECIMAL(38, 2))::DOUBLE AS total_clv_projected,
    total_clv_historical / n_customers AS avg_clv_historical,
    total_clv_projected / n_customers AS avg_clv_projected
FROM buyers
GROUP BY RFM_segment
