SELECT rank() OVER (ORDER BY myphone NULLS FIRST, branch_name NULLS FIRST) AS wallet_key,
    myphone AS wallet_number, left(myphone, 3) AS wallet_prefix, branch_key
FROM {raw} LEFT JOIN {dim_branch} USING (branch_name)
GROUP BY myphone, branch_name, branch_key
