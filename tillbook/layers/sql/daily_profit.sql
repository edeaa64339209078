SELECT branch_name, date, profit FROM {shifts}
