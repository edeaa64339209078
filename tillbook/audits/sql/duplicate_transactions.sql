WITH compared AS (
    SELECT entry_id, transaction_id,
        COLUMNS(* EXCLUDE (entry_id, transaction_id, source_file, broken_rules, route))::VARCHAR
    FROM {stream_standardize}
), varying AS (
    SELECT transaction_id, column_name
    FROM compared UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (entry_id, transaction_id))))
    GROUP BY transaction_id, column_name
    HAVING count(DISTINCT [cell]) > 1
), versions AS (
    SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (entry_id) FROM compared) GROUP BY ALL
)
SELECT transaction_id, count(*) AS entries, versions, coalesce(names, '') AS differing_columns,
    min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM compared
JOIN versions USING (transaction_id)
LEFT JOIN (
    SELECT transaction_id, string_agg(column_name, ',' ORDER BY column_name) AS names FROM varying GROUP BY ALL
) USING (transaction_id)
GROUP BY transaction_id, versions, names
HAVING entries > 1
