WITH counted AS (
    SELECT l.branch_name, date, sum(history_rows)::BIGINT AS history_rows, sum(export_rows)::BIGINT AS export_rows,
        sum(paper_rows)::BIGINT AS paper_rows, count(*) AS transactions, count(*) FILTER (NOT is_sound) AS broken_rows,
        sum(l.commission)::DECIMAL(28, 2) AS profit
    FROM {ledger:pooled_sources} l
    JOIN {raw:pooled_sources} USING (entry_id)
    JOIN (SELECT entry_id, bool_and(holds) AS is_sound FROM {silver_checks:pooled_sources} GROUP BY 1) USING (entry_id)
    GROUP BY ALL
)
SELECT counted.*, coalesce(shifts.is_true_shift, false) AS is_true_shift,
    broken_rows = 0 AND shifts.date IS NOT NULL AND broken.date IS NULL AS is_published
FROM counted
LEFT JOIN {shifts:pooled_sources} shifts USING (branch_name, date)
LEFT JOIN {broken_daily_rows:pooled_sources} broken USING (branch_name, date)
