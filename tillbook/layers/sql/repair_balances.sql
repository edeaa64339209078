SELECT myphone, ranked, transaction_id, total_before, total_balance_after_transaction FROM {silver_ledger}
