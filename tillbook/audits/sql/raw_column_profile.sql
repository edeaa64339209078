WITH raw_text AS (
    SELECT 'wallet_transactions' AS table_name, COLUMNS(* EXCLUDE (source_file))::VARCHAR FROM wallet_transactions
    UNION ALL
    SELECT 'paper_entries', COLUMNS(* EXCLUDE (entry_id, source_file))::VARCHAR FROM paper_entries
), cells AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS alike,
        if(regexp_matches(column_name, 'type|phone|name|text'), length(cell), NULL)::INT AS characters
    FROM raw_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, max(alike) AS top_count, min(characters) AS min_length,
    max(characters) AS max_length
FROM cells
GROUP BY table_name, column_name
