SELECT rule_name, count(*) FILTER (holds) AS passed, count(*) - passed AS failed
FROM {row_checks:backlog}
GROUP BY rule_name
