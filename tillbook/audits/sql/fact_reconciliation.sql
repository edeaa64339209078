WITH ledger_rows AS (
    SELECT myphone, ranked, date, branch_name, commission, count(*) FILTER (is_kept) AS fact_rows
    FROM {keyed_ledger}
    WHERE date_key IS NOT NULL
    GROUP BY ALL
)
SELECT date AS full_date, sum(if(branch_name IS NULL, 0, commission))::DECIMAL(28, 2) AS shift_profit,
    sum(commission * fact_rows)::DECIMAL(28, 2) AS transaction_commission,
    sum(if(branch_name IS NULL, commission, 0))::DECIMAL(28, 2) AS no_branch_commission,
    sum(if(fact_rows = 0, commission, 0))::DECIMAL(28, 2) AS dropped_commission,
    sum(commission * greatest(fact_rows - 1, 0))::DECIMAL(28, 2) AS multiplied_commission
FROM ledger_rows
GROUP BY date
