SELECT * EXCLUDE (profit, is_true_shift) FROM {shifts:backlog} WHERE NOT is_true_shift
