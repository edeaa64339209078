SELECT rule_name, count(*) FILTER (holds) AS passed, count(*) - passed AS failed
FROM {silver_checks:backlog} ANTI JOIN {row_checks:backlog} USING (rule_name)
GROUP BY rule_name
