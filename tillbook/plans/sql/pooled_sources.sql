-- The distinct raw rows of all three sources, numbered in the order of their columns.
SELECT row_number() OVER (
    ORDER BY transaction_id NULLS FIRST, transaction_type NULLS FIRST, amount NULLS FIRST,
        customer_phone_number NULLS FIRST, customer_name NULLS FIRST, total_balance_after_transaction NULLS FIRST,
        timestamp_text NULLS FIRST, commission NULLS FIRST, myphone NULLS FIRST, branch_name NULLS FIRST,
        cash_balance NULLS FIRST, is_cashout_row NULLS FIRST
) AS entry_id, *
FROM (
    SELECT * EXCLUDE (source, entry_id, source_file), min(source_file) AS source_file,
        count(*) FILTER (source = 'history') AS history_rows, count(*) FILTER (source = 'export') AS export_rows,
        count(*) FILTER (source = 'paper') AS paper_rows
    FROM (
        SELECT 'history' AS source, * FROM {corrected_history}
        UNION ALL BY NAME SELECT 'export' AS source, * FROM {exports}
        UNION ALL BY NAME SELECT 'paper' AS source, * FROM {backlog}
    )
    GROUP BY ALL
)
