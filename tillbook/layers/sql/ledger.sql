WITH filled AS (
    SELECT * REPLACE (coalesce(
        balance,
        recorded_opening + CASE transaction_type WHEN 'receive' THEN amount WHEN 'send' THEN -amount
            WHEN 'external' THEN -amount END
    )::DECIMAL(18, 2) AS balance)
    FROM {sequenced}
), opened AS (
    SELECT *, if(
        ranked = 1,
        recorded_opening,
        lag(if(transaction_type = 'receive' AND balance >= 190000, 0, balance))
            OVER (PARTITION BY myphone ORDER BY ranked)
    ) AS total_before
    FROM filled
), inferred AS (
    SELECT * REPLACE (
        coalesce(amount, if(transaction_type = 'receive', balance - total_before, total_before - balance))
            ::DECIMAL(18, 2) AS amount
    )
    FROM opened
)
SELECT * REPLACE (coalesce(
    5 * ceil(amount / CASE transaction_type WHEN 'receive' THEN 500 WHEN 'send' THEN 1000 END), 0
)::DECIMAL(18, 2) AS commission)
FROM inferred
