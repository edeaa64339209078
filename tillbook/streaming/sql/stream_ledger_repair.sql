SELECT * FROM {silver_ledger}
