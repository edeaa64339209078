SELECT branch_name, date, wallet_sum_start, wallet_sum_end FROM {shifts}
