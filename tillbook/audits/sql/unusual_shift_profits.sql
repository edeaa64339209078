WITH centred AS (
    SELECT branch_name, date, profit,
        quantile_disc(profit, 0.5) OVER (PARTITION BY branch_name, year(date)) AS median_profit
    FROM {dated_shifts}
)
SELECT *,
    (quantile_disc(abs(profit - median_profit), 0.5) OVER (PARTITION BY branch_name, year(date)))::DECIMAL(28, 2)
        AS median_deviation,
    (profit - median_profit)::DOUBLE / nullif(median_deviation, 0) AS score
FROM centred
QUALIFY median_deviation > 0 AND abs(profit - median_profit) > 5 * median_deviation
