SELECT * FROM {fact_branch_daily_profit} WHERE date_key IS NOT NULL
