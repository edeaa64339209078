SELECT * EXCLUDE (table_name) FROM {rules_dimensions} WHERE table_name = 'dim_branch'
