SELECT * EXCLUDE (entries, difference, is_true_shift, reason) FROM {shifts}
