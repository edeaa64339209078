SELECT transaction_id, amount, total_balance_after_transaction, commission, cash_balance FROM {silver_standardized}
