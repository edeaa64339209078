SELECT myphone, ranked, transaction_id, abs(raw_balance) AS recorded_balance, balance AS total_balance_after_transaction
FROM {ledger}
