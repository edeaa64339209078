SELECT transaction_id, customer_key, wallet_key, date_key, transaction_type_key, amount,
    balance AS total_balance_after_transaction, commission
FROM {keyed_ledger}
WHERE is_kept
