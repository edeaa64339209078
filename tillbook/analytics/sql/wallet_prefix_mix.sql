SELECT *, commission::DOUBLE / nullif(sum(commission) OVER (PARTITION BY year), 0) AS commission_share
FROM (
    SELECT year(date)::INT AS year, left(myphone, 3) AS wallet_prefix,
        left(myphone, 3) IN ('010', '012') AS is_accepted, count(DISTINCT myphone) AS wallets,
        count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
        sum(commission)::DECIMAL(28, 2) AS commission
    FROM {ledger}
    WHERE myphone IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
