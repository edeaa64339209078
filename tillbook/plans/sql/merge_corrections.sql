WITH winners AS (
    SELECT * FROM transaction_corrections
    WHERE transaction_id IS NOT NULL
    WINDOW newest_first AS (PARTITION BY transaction_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT DISTINCT * FROM wallet_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (corrected_at, is_deletion) FROM winners WHERE is_deletion IS NOT TRUE
