SELECT entry_id, myphone, branch_name, date, balance AS total_balance_after_transaction,
    if(is_cashout_row, 'flag_unexpected', 'flag_missing') AS mismatch,
    branch_name IS NOT NULL AND date IS NOT NULL
        AND ranked = max(ranked) OVER (PARTITION BY branch_name, date, myphone) AS closes_shift
FROM {ledger:backlog}
QUALIFY coalesce(transaction_type = 'receive' AND balance >= 190000, false) != coalesce(is_cashout_row, false)
