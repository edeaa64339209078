SELECT branch_key, date_key, wallet_sum_start, cash_start, wallet_sum_end, cash_end, external_sum, profit,
    is_true_shift, branch_name, date
FROM {shifts} LEFT JOIN {dim_branch} USING (branch_name) LEFT JOIN {dim_date} ON full_date = date
