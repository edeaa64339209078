SELECT branch_name, date, profit,
    (sum(profit) OVER (PARTITION BY branch_name, last_day(date) ORDER BY date))::DECIMAL(28, 2) AS month_to_date,
    (sum(profit) OVER (PARTITION BY branch_name, year(date) ORDER BY date))::DECIMAL(28, 2) AS year_to_date,
    (sum(profit) OVER (PARTITION BY branch_name ORDER BY date))::DECIMAL(28, 2) AS running_profit,
    count(*) OVER recent AS shifts_30d, (avg(profit) OVER recent)::DOUBLE AS mean_profit_30d
FROM {dated_shifts}
WINDOW recent AS (PARTITION BY branch_name ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
