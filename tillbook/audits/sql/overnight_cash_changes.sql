SELECT s.branch_name, s.date, p.date AS previous_date, p.cash_end AS previous_cash_end, s.cash_start,
    (s.cash_start - p.cash_end)::DECIMAL(28, 2) AS cash_change
FROM {shifts} s ASOF JOIN {shifts} p ON s.branch_name = p.branch_name AND s.date > p.date
WHERE cash_change != 0
