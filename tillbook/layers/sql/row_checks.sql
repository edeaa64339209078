SELECT * FROM {silver_checks}
WHERE rule_name IN ('valid_phone', 'commission_positive', 'balance_positive', 'valid_date', 'date_in_range')
