SELECT branch_name, date,
    CASE WHEN o.entries IS NULL THEN 'added' WHEN n.entries IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.profit AS old_profit, n.profit AS new_profit,
    (coalesce(n.profit, 0) - coalesce(o.profit, 0))::DECIMAL(28, 2) AS profit_change,
    o.is_true_shift AS was_true_shift, n.is_true_shift
FROM {shifts:distinct_history} o FULL JOIN {shifts:corrected_history} n USING (branch_name, date)
WHERE [o.wallet_sum_start, o.cash_start, o.wallet_sum_end, o.cash_end, o.external_sum, o.profit]
    IS DISTINCT FROM [n.wallet_sum_start, n.cash_start, n.wallet_sum_end, n.cash_end, n.external_sum, n.profit]
