-- uses: cohort_calendar, cohort_retention
SELECT cohort_index, coalesce(sum(n_customers), 0)::BIGINT AS active,
    sum(cohort_size)::BIGINT AS eligible, active / eligible AS rate
FROM cohort_calendar LEFT JOIN cohort_retention USING (cohort_month, cohort_index, cohort_size)
GROUP BY cohort_index
