SELECT rank() OVER (ORDER BY branch_name NULLS FIRST) AS branch_key, branch_name FROM {raw} GROUP BY branch_name
