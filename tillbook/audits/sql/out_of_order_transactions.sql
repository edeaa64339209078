SELECT transaction_id, myphone, branch_name, date, lag(transaction_id) OVER wallet AS previous_id,
    lag(date) OVER wallet AS previous_date, (previous_date - date)::INT AS days_back
FROM {standardized:distinct_history}
WHERE date IS NOT NULL
WINDOW wallet AS (PARTITION BY myphone ORDER BY transaction_id)
QUALIFY date < previous_date
