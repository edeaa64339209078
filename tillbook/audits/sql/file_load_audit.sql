SELECT file_path, regexp_full_match(file_path, '[^/]+/[^/]+/[^/]*\.csv') AS is_loaded,
    try_cast(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})\.csv', 1) AS DATE) AS file_date,
    coalesce(bool_or(is_header AND line_text = 'transaction_id,transaction_type,amount,customer_phone_number,'
        || 'customer_name,total_balance_after_transaction,timestamp,commission,myphone,branch_name,cash_balance,'
        || 'is_cashout_row'), false) AS header_matches,
    count(*) FILTER (NOT is_header) AS data_lines,
    count(*) FILTER (NOT is_header AND len(cells) != 12) AS ragged_lines,
    coalesce(sum(
        list_count([cells[1], cells[3], cells[6], cells[8], cells[11], cells[12]])
            - list_count([money[3], money[6], money[8], money[11]]) - (id IS NOT NULL)::INT - (flag IS NOT NULL)::INT
    ) FILTER (NOT is_header), 0)::BIGINT AS unreadable_cells
FROM (SELECT DISTINCT file_path FROM export_lines) LEFT JOIN {export_cells} USING (file_path)
GROUP BY file_path
