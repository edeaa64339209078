SELECT *, built_rows - kept_rows AS dropped_rows, NOT EXISTS {broken_daily_rows} AS is_published
FROM (
    SELECT 'dim_branch', (SELECT count(*) FROM {branch_members}), count(*) FROM {dim_branch}
    UNION ALL SELECT 'dim_transaction_type', (SELECT count(*) FROM {type_members}), count(*) FROM {dim_transaction_type}
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM {date_members}), count(*) FROM {dim_date}
    UNION ALL SELECT 'dim_wallet', (SELECT count(*) FROM {wallet_members}), count(*) FROM {dim_wallet}
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM {customer_members}), count(*) FROM {dim_customer}
    UNION ALL SELECT 'fact_transactions', count(*), count(*) FILTER (is_kept) FROM {keyed_ledger}
    UNION ALL SELECT 'fact_branch_daily_profit', count(*), count(*) FROM {shifts}
) AS counts (table_name, built_rows, kept_rows)
