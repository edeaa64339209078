SELECT table_name, rule.key AS rule_name, count(*) FILTER (rule.value) AS passed, count(*) - passed AS failed
FROM (
    SELECT 'dim_branch' AS table_name, unnest(map_entries(MAP {
        'valid_branch_key': branch_key IS NOT NULL,
        'valid_branch_name': branch_name IS NOT NULL
    })) AS rule
    FROM {branch_members}
    UNION ALL
    SELECT 'dim_transaction_type', unnest(map_entries(MAP {
        'valid_transaction_type_key': transaction_type_key IS NOT NULL,
        'valid_transaction_type_domain': transaction_type IN ('receive', 'send', 'external')
    }))
    FROM {type_members}
    UNION ALL
    SELECT 'dim_date', unnest(map_entries(MAP {
        'valid_date_key': date_key IS NOT NULL,
        'valid_full_date': full_date IS NOT NULL,
        'valid_year_range': year(full_date) BETWEEN 2015 AND 2026
    }))
    FROM {date_members}
    UNION ALL
    SELECT 'dim_wallet', unnest(map_entries(MAP {
        'valid_wallet_key': wallet_key IS NOT NULL,
        'valid_wallet_number': wallet_number IS NOT NULL,
        'valid_branch_key': branch_key IS NOT NULL,
        'valid_wallet_prefix': wallet_prefix IN ('010', '012')
    }))
    FROM {wallet_members}
    UNION ALL
    SELECT 'dim_customer', unnest(map_entries(MAP {
        'valid_customer_key': customer_key IS NOT NULL,
        'valid_customer_phone_number': customer_phone_number IS NOT NULL,
        'valid_branch_key': branch_key IS NOT NULL,
        'valid_customer_segment': customer_segment IN ('VIP', 'Normal')
    }))
    FROM {customer_members}
)
GROUP BY table_name, rule_name
