WITH stored AS (
    SELECT * FROM {customer_members:first_load} WHERE customer_phone_number IS NOT NULL AND branch_name IS NOT NULL
)
SELECT
    coalesce(
        s.customer_key,
        (SELECT coalesce(max(customer_key), 0) FROM stored)
            + row_number() OVER (PARTITION BY s.customer_key ORDER BY m.customer_key)
    ) AS customer_key,
    m.customer_name, m.customer_phone_number, m.branch_name, m.transactions, m.customer_segment,
    CASE WHEN s.customer_key IS NULL THEN 'added' WHEN m.transactions > s.transactions THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM {customer_members} m
LEFT JOIN stored s ON s.customer_name IS NOT DISTINCT FROM m.customer_name
    AND s.customer_phone_number = m.customer_phone_number AND s.branch_name = m.branch_name
WHERE m.customer_phone_number IS NOT NULL AND m.branch_name IS NOT NULL
