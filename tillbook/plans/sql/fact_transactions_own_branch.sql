SELECT transaction_id, customer_key, wallet_key, date_key, transaction_type_key, amount,
    balance AS total_balance_after_transaction, commission, branch_key
FROM {keyed_ledger:distinct_history} JOIN {dim_branch} USING (branch_name)
WHERE is_kept AND customer_branch_key = branch_key AND wallet_branch_key = branch_key
