SELECT branch_name, date, external_sum FROM {shifts}
