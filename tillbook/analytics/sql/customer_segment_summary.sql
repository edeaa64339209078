SELECT *, amount::DOUBLE / transactions AS mean_amount,
    commission::DOUBLE / nullif(sum(commission) OVER (PARTITION BY year), 0) AS commission_share
FROM (
    SELECT year(date)::INT AS year, customer_segment, count(DISTINCT customer_key) AS customers,
        count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS amount, sum(commission)::DECIMAL(28, 2) AS commission
    FROM {keyed_ledger} JOIN {dim_customer} USING (customer_key)
    WHERE is_kept
    GROUP BY ALL
)
