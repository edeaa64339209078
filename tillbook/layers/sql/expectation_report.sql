SELECT rule.key AS rule_name, count(*) FILTER (rule.value) AS passed, count(*) - passed AS failed
FROM (
    SELECT unnest(map_entries(MAP {
        'valid_branch_key': branch_key IS NOT NULL,
        'valid_date_key': date_key IS NOT NULL,
        'wallet_sum_start_not_null': wallet_sum_start IS NOT NULL,
        'cash_start_not_null': cash_start IS NOT NULL,
        'wallet_sum_end_not_null': wallet_sum_end IS NOT NULL,
        'cash_end_not_null': cash_end IS NOT NULL,
        'wallet_sum_end_non_negative': wallet_sum_end >= 0,
        'cash_end_non_negative': cash_end >= 0,
        'external_sum_non_negative': external_sum >= 0,
        'profit_non_negative': profit >= 0,
        'shift_always_balanced': is_true_shift
    })) AS rule
    FROM {fact_branch_daily_profit}
)
GROUP BY rule_name
