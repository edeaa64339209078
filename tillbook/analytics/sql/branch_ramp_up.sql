SELECT age_months, count(*) AS branches, avg(profit::DOUBLE) AS mean_profit, median(profit::DOUBLE) AS median_profit,
    median(cumulative::DOUBLE) AS median_cumulative_profit
FROM (
    SELECT profit, (rank() OVER branch - 1)::INT AS age_months, sum(profit) OVER branch AS cumulative
    FROM {branch_growth}
    WINDOW branch AS (PARTITION BY branch_name ORDER BY month_start)
)
GROUP BY age_months
