SELECT *, (sum(transactions) OVER (PARTITION BY wallet_prefix))::BIGINT AS prefix_transactions,
    transactions / nullif(prefix_transactions, 0) AS prefix_share
FROM (
    SELECT wallet_key, wallet_number, wallet_prefix, count(ranked) AS transactions,
        count(DISTINCT date_key) AS active_days, count(DISTINCT customer_key) AS customers,
        sum(if(transaction_type = 'receive', amount, 0))::DECIMAL(28, 2) AS inflow,
        sum(if(transaction_type != 'receive', amount, 0))::DECIMAL(28, 2) AS outflow,
        coalesce(sum(commission), 0)::DECIMAL(28, 2) AS commission, max(balance) AS peak_balance
    FROM {dim_wallet} LEFT JOIN (SELECT * FROM {keyed_ledger} WHERE is_kept) USING (wallet_key)
    GROUP BY ALL
)
