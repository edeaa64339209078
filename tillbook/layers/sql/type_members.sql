SELECT rank() OVER (ORDER BY transaction_type NULLS FIRST) AS transaction_type_key, transaction_type
FROM {raw}
GROUP BY transaction_type
