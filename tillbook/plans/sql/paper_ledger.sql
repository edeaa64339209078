SELECT entry_id, transaction_id, transaction_type, amount, customer_phone_number, customer_name,
    balance AS total_balance_after_transaction, date, commission, myphone, branch_name, cash_balance, is_cashout_row,
    source_file, ranked, total_before, broken_rules
FROM {ledger:backlog}
JOIN (
    SELECT entry_id, coalesce(string_agg(rule_name, ',' ORDER BY rule_name) FILTER (NOT holds), '') AS broken_rules
    FROM {silver_checks:backlog}
    GROUP BY entry_id
) USING (entry_id)
