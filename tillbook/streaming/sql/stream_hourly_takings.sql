SELECT branch_name, date_trunc('hour', local_time) AS hour_start, count(*) AS transactions,
    count(*) - count(amount) AS unpriced, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
    coalesce(sum(5 * ceil(amount / CASE transaction_type WHEN 'receive' THEN 500 WHEN 'send' THEN 1000 END)), 0)
        ::DECIMAL(28, 2) AS commission
FROM {timed:distinct_history}
WHERE branch_name IS NOT NULL AND local_time IS NOT NULL
GROUP BY ALL
