-- Each row's place in its wallet, and its opening going by the balances on record.
SELECT *, row_number() OVER wallet AS ranked,
    CASE
        WHEN row_number() OVER wallet = 1 THEN if(transaction_type IN ('send', 'external'), 100000, 0)
        ELSE lag(if(transaction_type = 'receive' AND balance >= 190000, 0, balance)) OVER wallet
    END AS recorded_opening
FROM {standardized}
WINDOW wallet AS (PARTITION BY myphone ORDER BY transaction_id NULLS FIRST, entry_id)
