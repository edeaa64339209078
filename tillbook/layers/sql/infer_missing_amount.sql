SELECT myphone, ranked, transaction_id, raw_amount AS recorded_amount, amount FROM {ledger}
