SELECT * FROM wallet_transactions
