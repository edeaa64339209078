SELECT transaction_id, branch_key FROM {raw} LEFT JOIN {dim_branch} USING (branch_name)
