SELECT branch_name, year,
    (rank() OVER (PARTITION BY branch_name, year ORDER BY commission DESC, customer_phone_number))::INT AS place,
    customer_phone_number, transactions, commission,
    commission::DOUBLE / nullif(sum(commission) OVER (PARTITION BY branch_name, year), 0) AS commission_share
FROM (
    SELECT branch_name, year(date)::INT AS year, customer_phone_number, count(*) AS transactions,
        sum(commission)::DECIMAL(28, 2) AS commission
    FROM {ledger}
    WHERE branch_name IS NOT NULL AND date IS NOT NULL AND customer_phone_number IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
