SELECT branch_name, date, cash_start FROM {shifts}
