-- The customer table at each `moment` of the enclosing statement's `moments`, from its `sales`.
WITH totals AS (
    SELECT moment, customer_unique_id,
        min(sold_at) AS first_purchase_date,
        max(sold_at) AS last_purchase_date,
        count(DISTINCT order_id) AS frequency,
        sum(order_revenue) AS monetary,
        first(customer_state ORDER BY sold_at, order_id, customer_state) AS customer_state,
        first(customer_city ORDER BY sold_at, order_id, customer_state, customer_city)
            AS customer_city,
        date_sub('day', max(sold_at), moment) AS recency_days,
        date_sub('day', min(sold_at), max(sold_at)) AS tenure_days
    FROM sales JOIN moments ON sold_at <= moment
    WHERE customer_unique_id IS NOT NULL
    GROUP BY moment, customer_unique_id
), ranked AS (
    SELECT *,
        greatest(count(*) OVER (PARTITION BY moment) - 1, 1) AS span,
        row_number() OVER (PARTITION BY moment ORDER BY recency_days, customer_unique_id)
            AS recency_rank,
        row_number() OVER (PARTITION BY moment ORDER BY frequency, customer_unique_id)
            AS frequency_rank,
        row_number() OVER (PARTITION BY moment ORDER BY monetary, customer_unique_id)
            AS monetary_rank
    FROM totals
)
SELECT * EXCLUDE (span),
    round_even(monetary::DOUBLE / frequency * 100, 0) / 100 AS avg_order_value,
    6 - greatest(1, ceil(5 * (recency_rank - 1) / span))::INTEGER AS R_score,
    greatest(1, ceil(5 * (frequency_rank - 1) / span))::INTEGER AS F_score,
    greatest(1, ceil(5 * (monetary_rank - 1) / span))::INTEGER AS M_score,
    concat(R_score, F_score, M_score) AS RFM_score,
    -- Segment labels with the scores that earn them.
    CASE
        WHEN least(R_score, F_score, M_score) >= 4 THEN 'Champions'
        WHEN least(R_score, F_score, M_score) >= 3 THEN 'Loyal Customers'
        WHEN R_score >= 4 AND F_score <= 2 THEN 'New / Promising'
        WHEN R_score <= 2 AND least(F_score, M_score) >= 4 THEN 'At Risk (High Value)'
        WHEN R_score <= 2 AND F_score >= 3 THEN 'At Risk'
        WHEN greatest(R_score, F_score, M_score) <= 2 THEN 'Lost / Hibernating'
        ELSE 'Needs Attention'
    END AS RFM_segment,
    recency_days > 180 AS is_churned,
    round_even(monetary::DOUBLE * 100, 0) / 100 AS CLV_historical,
    round_even(
        monetary::DOUBLE / frequency * (frequency / greatest(tenure_days / 365.25::DOUBLE, 1))
            * 2 * 100,
        0
    ) / 100 AS value_if_active,
    CASE WHEN is_churned THEN 0 ELSE value_if_active END AS CLV_projected
FROM ranked
