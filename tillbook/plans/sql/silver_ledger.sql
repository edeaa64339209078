SELECT transaction_id, transaction_type, amount, customer_phone_number, customer_name,
    balance AS total_balance_after_transaction, date, commission, myphone, branch_name, cash_balance, is_cashout_row,
    source_file, ranked, total_before
FROM {ledger}
