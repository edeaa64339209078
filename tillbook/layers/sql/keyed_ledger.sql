-- Each ledger row once per combination of matching members, and whether the transaction fact keeps it.
SELECT l.*, customer_key, wallet_key, date_key, transaction_type_key,
    c.branch_key AS customer_branch_key, w.branch_key AS wallet_branch_key,
    coalesce(
        transaction_id IS NOT NULL AND customer_key + wallet_key + date_key + transaction_type_key IS NOT NULL
            AND amount >= 0 AND commission >= 0 AND balance BETWEEN 0 AND 200000,
        false
    ) AS is_kept
FROM {ledger} l
LEFT JOIN {dim_transaction_type} USING (transaction_type)
LEFT JOIN {dim_customer} c USING (customer_phone_number, customer_name)
LEFT JOIN {dim_wallet} w ON wallet_number = myphone
LEFT JOIN {dim_date} ON full_date = date
