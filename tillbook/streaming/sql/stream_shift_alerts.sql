SELECT branch_name, date, entries, profit, difference, reason AS alert FROM {shifts:backlog}
