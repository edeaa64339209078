WITH hours AS (
    SELECT branch_name, local_time::DATE AS date, hour(local_time)::INT AS hour_of_day, count(*) AS served
    FROM {timed:distinct_history}
    WHERE branch_name IS NOT NULL AND local_time IS NOT NULL
    GROUP BY ALL
)
SELECT branch_name, (dayofweek(date) + 1)::INT AS day_of_week, hour_of_day, sum(served)::BIGINT AS transactions,
    sum(served) / sum(sum(served)) OVER (PARTITION BY branch_name) AS branch_share, max(served) AS peak_transactions,
    first(date ORDER BY served DESC, date) AS peak_date
FROM hours
GROUP BY branch_name, day_of_week, hour_of_day
