SELECT myphone, ranked, transaction_id, branch_name, date, transaction_type, amount, total_before,
    balance AS total_balance_after_transaction,
    (total_before + if(transaction_type = 'receive', amount, -amount))::DECIMAL(28, 2) AS expected_balance,
    (balance - expected_balance)::DECIMAL(28, 2) AS difference
FROM {ledger}
WHERE transaction_type IN ('receive', 'send', 'external') AND difference != 0
