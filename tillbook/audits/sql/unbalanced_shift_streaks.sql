SELECT branch_name, min(date) AS first_date, max(date) AS last_date, count(*) AS shifts,
    count(*) - count(difference) AS incomplete_shifts, sum(difference)::DECIMAL(28, 2) AS net_difference
FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_name ORDER BY date)
        - row_number() OVER (PARTITION BY branch_name, is_true_shift ORDER BY date) AS streak
    FROM {shifts:backlog}
)
WHERE NOT is_true_shift
GROUP BY branch_name, streak
HAVING shifts > 1
