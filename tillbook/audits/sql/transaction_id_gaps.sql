SELECT transaction_id + 1 AS first_missing, lead(transaction_id) OVER ids - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_ids, source_file AS file_before,
    lead(source_file) OVER ids AS file_after
FROM {distinct_history}
WINDOW ids AS (ORDER BY transaction_id)
QUALIFY missing_ids > 0
