SELECT transaction_id,
    CASE WHEN o.ranked IS NULL THEN 'added' WHEN n.ranked IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.amount AS old_amount, o.total_before AS old_before, o.balance AS old_after, o.commission AS old_commission,
    n.amount AS new_amount, n.total_before AS new_before, n.balance AS new_after, n.commission AS new_commission,
    (transaction_id IN (SELECT transaction_id FROM transaction_corrections)) IS NOT TRUE AS is_knock_on
FROM {ledger:distinct_history} o FULL JOIN {ledger:corrected_history} n USING (transaction_id)
WHERE [o.amount, o.total_before, o.balance, o.commission]
    IS DISTINCT FROM [n.amount, n.total_before, n.balance, n.commission]
