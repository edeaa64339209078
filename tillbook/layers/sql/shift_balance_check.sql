SELECT * EXCLUDE (entries, profit, difference, reason) FROM {shifts:backlog}
