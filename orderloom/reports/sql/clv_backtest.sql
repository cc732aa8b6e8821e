-- uses: past_buyers
SELECT RFM_segment, is_churned, count(*) AS n_customers,
    count(*) FILTER (has_returned) AS returned_customers,
    sum(later_revenue)::DOUBLE AS actual_revenue,
    sum(CLV_projected * 181 / 730.5) AS forecast_revenue,
    avg(abs(CLV_projected * 181 / 730.5 - later_revenue::DOUBLE)) AS mean_abs_error
FROM past_buyers
GROUP BY RFM_segment, is_churned
