SELECT * FROM {rules_branch_daily} WHERE rule_name != 'shift_always_balanced'
