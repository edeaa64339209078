-- Walks from every recorded balance and every wallet's first row along the rows that lack a balance.
WITH RECURSIVE entries AS (
    SELECT *, CASE transaction_type WHEN 'receive' THEN amount WHEN 'send' THEN -amount WHEN 'external' THEN -amount END
        AS step
    FROM {sequenced:backlog}
), walked (myphone, ranked, transaction_type, filled, depth) AS (
    SELECT myphone, ranked, transaction_type, coalesce(balance, recorded_opening + step)::DECIMAL(18, 2),
        (balance IS NULL)::BIGINT
    FROM entries
    WHERE balance IS NOT NULL OR ranked = 1
    UNION ALL
    SELECT e.myphone, e.ranked, e.transaction_type,
        if(w.transaction_type = 'receive' AND filled >= 190000, 0, filled) + step, depth + 1
    FROM walked w JOIN entries e ON e.myphone IS NOT DISTINCT FROM w.myphone AND e.ranked = w.ranked + 1
    WHERE balance IS NULL
), opened AS (
    SELECT e.*, filled, depth, if(
        e.ranked = 1,
        recorded_opening,
        lag(if(e.transaction_type = 'receive' AND filled >= 190000, 0, filled))
            OVER (PARTITION BY e.myphone ORDER BY e.ranked)
    ) AS total_before,
    coalesce(amount, if(e.transaction_type = 'receive', filled - total_before, total_before - filled)) AS moved
    FROM entries e JOIN walked w ON e.myphone IS NOT DISTINCT FROM w.myphone AND e.ranked = w.ranked
)
SELECT entry_id, myphone, ranked, total_before, moved::DECIMAL(18, 2) AS amount,
    filled AS total_balance_after_transaction,
    coalesce(5 * ceil(moved / CASE transaction_type WHEN 'receive' THEN 500 WHEN 'send' THEN 1000 END), 0)
        ::DECIMAL(18, 2) AS commission,
    if(filled IS NULL, NULL, depth) AS fill_depth
FROM opened
