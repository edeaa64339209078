SELECT branch_name, date_trunc('month', date)::DATE AS month_start, rule_name, count(*) AS rows_checked,
    count(*) FILTER (NOT holds) AS failed, failed / rows_checked AS failure_rate,
    min(entry_id) FILTER (NOT holds) AS first_entry_id,
    arg_min(source_file, entry_id) FILTER (NOT holds) AS first_source_file
FROM {standardized:backlog} JOIN {silver_checks:backlog} USING (entry_id)
GROUP BY branch_name, month_start, rule_name
HAVING failed > 0
