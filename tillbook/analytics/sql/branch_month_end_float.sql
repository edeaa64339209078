WITH positions AS (
    SELECT branch_name, date, if(is_cashout_row, 0, balance) AS held,
        lead(date, 1, DATE '9999-12-31') OVER (PARTITION BY myphone ORDER BY date, ranked) AS replaced_on
    FROM {ledger}
    WHERE myphone IS NOT NULL AND branch_name IS NOT NULL AND balance IS NOT NULL AND year(date) BETWEEN 2015 AND 2026
), months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS month_end
    FROM positions
)
SELECT branch_name, month_end, count(*) AS wallets, sum(held)::DECIMAL(28, 2) AS wallet_float,
    count(*) FILTER (last_day(date) < month_end) AS idle_wallets,
    sum(if(last_day(date) < month_end, held, 0))::DECIMAL(28, 2) AS idle_float
FROM positions JOIN months ON date <= month_end AND month_end < replaced_on
GROUP BY ALL
