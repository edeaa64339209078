SELECT transaction_id, transaction_type, amount, customer_phone_number, customer_name,
    balance AS total_balance_after_transaction, date, commission, myphone, branch_name, cash_balance, is_cashout_row,
    source_file,
    coalesce(
        regexp_full_match(customer_phone_number, '01[0125][0-9]{8}') AND commission IS NOT NULL
            AND year(date) BETWEEN 2015 AND 2026,
        false
    ) AS is_valid
FROM {standardized}
