WITH runs AS (
    SELECT 1 AS run_no, * FROM {refresh_outcome:exports} UNION ALL SELECT 2, * FROM {refresh_outcome:history}
)
SELECT run.run_no, ['bronze', 'silver', 'silver', 'gold'][run.step] || '.' || run.table_name AS qualified_name,
    shown.run_no AS shown_run, shown.row_count, shown.control_total
FROM runs run
LEFT JOIN runs shown ON shown.table_name = run.table_name AND shown.run_no <= run.run_no AND shown.status = 'published'
QUALIFY row_number() OVER (PARTITION BY run.run_no, run.table_name ORDER BY shown.run_no DESC) = 1
