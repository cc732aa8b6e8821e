-- uses: sale_times
WITH durations AS (
    SELECT date_sub('day', sold_at, coalesce(next_at, snapshot)) AS duration_days,
        (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
        count(next_at) AS n_repeated,
        count(*) - count(next_at) AS n_censored
    FROM sale_times
    WHERE previous_at IS NULL
    GROUP BY duration_days
)
SELECT *, product(1 - n_repeated / at_risk) OVER (ORDER BY duration_days) AS survival
FROM durations
