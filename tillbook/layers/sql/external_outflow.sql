SELECT branch_name, date, sum(amount)::DECIMAL(28, 2) AS external_sum
FROM {ledger}
WHERE transaction_type = 'external'
GROUP BY ALL
