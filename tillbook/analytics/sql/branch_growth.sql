WITH earned AS (
    SELECT branch_name, date_trunc('month', date)::DATE AS month_start, sum(profit) AS earned
    FROM {dated_shifts}
    GROUP BY ALL
), months AS (
    SELECT branch_name,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM earned
    GROUP BY branch_name
)
SELECT branch_name, month_start, coalesce(earned, 0)::DECIMAL(28, 2) AS profit,
    lag(profit, 12) OVER branch AS profit_year_ago,
    (profit - profit_year_ago)::DOUBLE / nullif(profit_year_ago, 0) AS growth,
    (sum(profit) OVER (branch ROWS 11 PRECEDING))::DECIMAL(28, 2) AS profit_12m
FROM months LEFT JOIN earned USING (branch_name, month_start)
WINDOW branch AS (PARTITION BY branch_name ORDER BY month_start)
