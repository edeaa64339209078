SELECT NULL::BIGINT AS entry_id, * FROM wallet_transactions
