WITH islands AS (
    SELECT *, rank() OVER (PARTITION BY myphone ORDER BY transaction_id)
        - rank() OVER (PARTITION BY myphone, branch_name ORDER BY transaction_id) AS island
    FROM {standardized:distinct_history}
    WHERE myphone IS NOT NULL AND branch_name IS NOT NULL
), runs AS (
    SELECT myphone, branch_name, min(transaction_id) AS from_id, count(*) AS transactions, min(date) AS first_date,
        max(date) AS last_date
    FROM islands
    GROUP BY myphone, branch_name, island
)
SELECT myphone, rank() OVER wallet AS version_no, branch_name, from_id, lead(from_id) OVER wallet AS until_id,
    until_id IS NULL AS is_current, transactions, first_date, last_date
FROM runs
WINDOW wallet AS (PARTITION BY myphone ORDER BY from_id)
