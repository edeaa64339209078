SELECT * FROM {fact_branch_daily_profit}
WHERE NOT (is_true_shift AND date_key IS NOT NULL AND least(wallet_sum_end, cash_end, external_sum, profit) >= 0)
