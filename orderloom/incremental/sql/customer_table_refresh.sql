-- uses: dim_customers_rfm, current_customers
SELECT customer_unique_id,
    CASE
        WHEN a.frequency IS NULL THEN 'inserted'
        WHEN b.frequency IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    a.frequency AS old_frequency, b.frequency AS new_frequency,
    a.monetary AS old_monetary, b.monetary AS new_monetary,
    a.RFM_segment AS old_segment, b.RFM_segment AS new_segment,
    a.is_churned AS old_is_churned, b.is_churned AS new_is_churned
FROM dim_customers_rfm a FULL JOIN current_customers b USING (customer_unique_id)
WHERE (a.frequency, a.monetary, a.RFM_segment, a.is_churned)
    IS DISTINCT FROM (b.frequency, b.monetary, b.RFM_segment, b.is_churned)
