WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY branch_name, date ORDER BY transaction_id NULLS FIRST, entry_id) AS place,
        ranked = min(ranked) OVER wallet_day AS opens_wallet, ranked = max(ranked) OVER wallet_day AS closes_wallet
    FROM {ledger}
    WHERE branch_name IS NOT NULL AND date IS NOT NULL
    WINDOW wallet_day AS (PARTITION BY branch_name, date, myphone)
)
SELECT branch_name, date, count(*) AS entries,
    sum(total_before) FILTER (opens_wallet)::DECIMAL(28, 2) AS wallet_sum_start,
    arg_min_null(cash_balance, place) AS cash_start,
    sum(if(is_cashout_row, 0, balance)) FILTER (closes_wallet)::DECIMAL(28, 2) AS wallet_sum_end,
    arg_max_null(cash_balance, place) AS cash_end,
    coalesce(sum(amount) FILTER (transaction_type = 'external'), 0)::DECIMAL(28, 2) AS external_sum,
    sum(commission)::DECIMAL(28, 2) AS profit,
    (wallet_sum_end + cash_end + external_sum - wallet_sum_start - cash_start)::DECIMAL(28, 2) AS difference,
    coalesce(difference = 0, false) AS is_true_shift,
    CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference < 0 THEN 'shortage'
        WHEN difference > 0 THEN 'surplus' END AS reason
FROM placed
GROUP BY branch_name, date
