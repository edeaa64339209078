SELECT table_name, bool_and(is_valid) AS passes, concat_ws(
    ',',
    max(if(commission IS NULL, 'commission_positive', NULL)),
    max(if(year(date) BETWEEN 2015 AND 2026, NULL, 'date_in_range')),
    max(if(date IS NULL, 'valid_date', NULL)),
    max(if(regexp_full_match(customer_phone_number, '01[0125][0-9]{8}'), NULL, 'valid_phone'))
) AS broken_rules
FROM (
    SELECT 'wallet_transactions' AS table_name, * FROM {silver_standardized}
    UNION ALL SELECT 'paper_entries', * FROM {silver_standardized:backlog}
)
GROUP BY table_name
