SELECT * FROM {dimension_rule_report:backlog}
