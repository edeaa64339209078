SELECT *, profit::DOUBLE / shifts AS profit_per_shift,
    profit::DOUBLE / nullif(sum(profit) OVER (PARTITION BY year), 0) AS profit_share,
    rank() OVER (PARTITION BY year ORDER BY profit DESC) AS profit_rank
FROM (
    SELECT year(date)::INT AS year, branch_name, count(*) AS shifts, sum(profit)::DECIMAL(28, 2) AS profit,
        sum(external_sum)::DECIMAL(28, 2) AS external_sum
    FROM {dated_shifts}
    GROUP BY ALL
)
