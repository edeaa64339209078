-- The outcome of a refresh, with the rules that stopped it. A gate is only reached if the earlier ones hold.
SELECT *, CASE
    WHEN status != 'failed' THEN ''
    WHEN step = 2 THEN (SELECT string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) FROM {row_checks} WHERE NOT holds)
    WHEN step = 3
        THEN (SELECT string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) FROM {silver_checks} WHERE NOT holds)
    ELSE (SELECT string_agg(rule_name, ',' ORDER BY rule_name) FROM {expectation_report} WHERE failed > 0)
END AS broken_rules
FROM {refresh_outcome}
