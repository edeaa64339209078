SELECT period_level, period_start, branch_name, count(*) AS shifts,
    count(*) FILTER (NOT is_true_shift) AS unbalanced_shifts, count(DISTINCT branch_name) AS branches,
    count(DISTINCT date) AS trading_days, sum(profit)::DECIMAL(28, 2) AS profit,
    sum(external_sum)::DECIMAL(28, 2) AS external_sum
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_level,
        unnest([date_trunc('month', date), date_trunc('quarter', date), date_trunc('year', date), NULL])::DATE
            AS period_start
    FROM {dated_shifts}
)
GROUP BY period_level, period_start, ROLLUP (branch_name)
