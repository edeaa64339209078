SELECT myphone, transaction_id AS last_id, branch_name, date, balance AS last_balance,
    if(transaction_type = 'receive' AND balance >= 190000, 0, balance) AS available,
    (200000 - available)::DECIMAL(18, 2) AS headroom
FROM {ledger:distinct_history}
WHERE myphone IS NOT NULL
QUALIFY ranked = max(ranked) OVER (PARTITION BY myphone)
