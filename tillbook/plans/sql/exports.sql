SELECT NULL::BIGINT AS entry_id, id AS transaction_id, cells[2] AS transaction_type, money[3] AS amount,
    cells[4] AS customer_phone_number, cells[5] AS customer_name, money[6] AS total_balance_after_transaction,
    cells[7] AS timestamp_text, money[8] AS commission, cells[9] AS myphone, cells[10] AS branch_name,
    money[11] AS cash_balance, flag AS is_cashout_row, file_path AS source_file
FROM {export_cells}
WHERE NOT is_header AND regexp_full_match(file_path, '[^/]+/[^/]+/[^/]*\.csv')
