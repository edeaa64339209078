WITH paused AS (
    SELECT *, local_time - lag(local_time) OVER (PARTITION BY phone, branch_name ORDER BY local_time) AS pause
    FROM {timed:distinct_history}
    WHERE phone IS NOT NULL AND branch_name IS NOT NULL AND local_time IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY phone, branch_name ORDER BY local_time) AS visit
    FROM paused
)
SELECT phone AS customer_phone_number, branch_name, min(local_time) AS started_at, max(local_time) AS ended_at,
    count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM numbered
GROUP BY phone, branch_name, visit
