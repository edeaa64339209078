SELECT myphone, ranked, transaction_id, transaction_type, amount, commission FROM {ledger}
