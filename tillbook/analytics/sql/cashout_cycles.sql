SELECT myphone, cycle_no, min(transaction_id) AS first_id, max(transaction_id) AS last_id, min(date) AS first_date,
    max(date) AS last_date, count(*) AS transactions, sum(commission)::DECIMAL(28, 2) AS commission,
    max(balance) FILTER (ends_cycle) AS cashed_out
FROM (
    SELECT *, (transaction_type = 'receive' AND balance >= 190000) IS TRUE AS ends_cycle,
        (1 + sum(ends_cycle::INT) OVER (PARTITION BY myphone ORDER BY ranked) - ends_cycle::INT)::BIGINT AS cycle_no
    FROM {ledger}
)
GROUP BY myphone, cycle_no
