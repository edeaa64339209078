SELECT * FROM {branch_members} WHERE branch_name IS NOT NULL
