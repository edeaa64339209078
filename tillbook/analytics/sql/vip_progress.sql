SELECT customer_key, count(*) AS transactions, greatest(2880 - count(*), 0) AS rows_to_vip, min(date) AS first_date,
    max(date) AS last_date, (list(transaction_id ORDER BY transaction_id))[2880] AS promoted_at_id,
    (list(date ORDER BY transaction_id))[2880] AS promoted_on
FROM {customer_members} m
JOIN {standardized} s ON s.customer_name IS NOT DISTINCT FROM m.customer_name
    AND s.customer_phone_number = m.customer_phone_number AND s.branch_name = m.branch_name
GROUP BY customer_key
