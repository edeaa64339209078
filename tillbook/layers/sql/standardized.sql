SELECT entry_id, transaction_id, transaction_type, amount, phone AS customer_phone_number, customer_name,
    abs(total_balance_after_transaction) AS balance, local_time::DATE AS date, abs(commission) AS commission,
    myphone, branch_name, cash_balance, is_cashout_row, source_file,
    amount AS raw_amount, total_balance_after_transaction AS raw_balance, commission AS raw_commission,
    customer_phone_number AS raw_phone
FROM {timed}
