WITH replayed AS (
    SELECT *,
        coalesce(CASE transaction_type WHEN 'receive' THEN -amount WHEN 'send' THEN amount END, 0)
            + if(is_cashout_row, coalesce(balance, 0), 0) AS till_move,
        sum(till_move) OVER (PARTITION BY branch_name, date ORDER BY transaction_id, ranked) AS till
    FROM {ledger}
    WHERE branch_name IS NOT NULL AND date IS NOT NULL
)
SELECT branch_name, date, sum(till_move)::DECIMAL(28, 2) AS net_cash_move,
    greatest(-min(till), 0)::DECIMAL(28, 2) AS cash_needed,
    first(transaction_id ORDER BY till, transaction_id) FILTER (till < 0) AS lowest_at_id
FROM replayed
GROUP BY branch_name, date
