-- What one refresh of an empty warehouse publishes. A step is blocked by a broken gate at or before it.
WITH built (step, table_name, row_count, control_total, is_broken) AS (
    SELECT 1, 'bronze_transactions', count(*), sum(amount), false FROM {raw}
    UNION ALL SELECT 2, 'silver_standardized', count(*), sum(amount), NOT bool_and(is_valid) FROM {silver_standardized}
    UNION ALL SELECT 3, 'silver_ledger', count(*), sum(amount), NOT bool_and(coalesce(
        amount >= 0 AND total_before >= 0 AND balance BETWEEN 0 AND 200000 AND CASE transaction_type
            WHEN 'receive' THEN commission > 0 AND balance > total_before
            WHEN 'send' THEN commission > 0 AND balance <= total_before
            WHEN 'external' THEN balance <= total_before
        END,
        false
    )) FROM {ledger}
    UNION ALL SELECT 4, 'dim_branch', count(*), NULL, false FROM {dim_branch}
    UNION ALL SELECT 4, 'dim_transaction_type', count(*), NULL, false FROM {dim_transaction_type}
    UNION ALL SELECT 4, 'dim_date', count(*), NULL, false FROM {dim_date}
    UNION ALL SELECT 4, 'dim_wallet', count(*), NULL, false FROM {dim_wallet}
    UNION ALL SELECT 4, 'dim_customer', count(*), NULL, false FROM {dim_customer}
    UNION ALL SELECT 4, 'fact_transactions', count(*), sum(amount), false FROM {fact_transactions}
    UNION ALL SELECT 4, 'fact_branch_daily_profit', count(*), sum(profit), EXISTS {broken_daily_rows} FROM {shifts}
), gated AS (
    SELECT *, min(step) FILTER (is_broken) OVER () AS stopped_at,
        CASE WHEN step = stopped_at AND is_broken THEN 'failed' WHEN step >= stopped_at THEN 'skipped'
            ELSE 'published' END AS status
    FROM built
)
SELECT step, table_name, status, if(status = 'published', row_count, NULL) AS row_count,
    if(status = 'published', control_total, NULL)::DECIMAL(28, 2) AS control_total
FROM gated
