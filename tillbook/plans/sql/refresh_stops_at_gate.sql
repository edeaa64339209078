SELECT run_no, table_name, status,
    last_value(row_count IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY run_no) AS stored_rows, broken_rules
FROM (
    SELECT 1 AS run_no, * FROM {refresh_outcome_with_rules:exports}
    UNION ALL SELECT 2, * FROM {refresh_outcome_with_rules:backlog}
    UNION ALL SELECT 3, * FROM {refresh_outcome_with_rules:valid_entries}
    UNION ALL SELECT 4, * FROM {refresh_outcome_with_rules:sound_wallets}
)
