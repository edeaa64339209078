SELECT
    rank() OVER (ORDER BY customer_name NULLS FIRST, customer_phone_number NULLS FIRST, branch_name NULLS FIRST)
        AS customer_key,
    customer_name, customer_phone_number, if(count(*) >= 2880, 'VIP', 'Normal') AS customer_segment, branch_key,
    branch_name, count(*) AS transactions
FROM {standardized} LEFT JOIN {dim_branch} USING (branch_name)
GROUP BY customer_name, customer_phone_number, branch_name, branch_key
