SELECT branch_name, date, cash_start, cash_end FROM {shifts}
