SELECT * FROM {expectation_report:backlog}
