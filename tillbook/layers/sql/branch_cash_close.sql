SELECT branch_name, date, cash_end FROM {shifts}
