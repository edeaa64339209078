SELECT *, transactions / sum(transactions) OVER (PARTITION BY month_start) AS count_share,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY month_start), 0) AS amount_share
FROM (
    SELECT date_trunc('month', date)::DATE AS month_start, transaction_type, count(*) AS transactions,
        sum(amount)::DECIMAL(28, 2) AS amount, sum(commission)::DECIMAL(28, 2) AS commission
    FROM {keyed_ledger}
    WHERE is_kept
    GROUP BY ALL
)
