SELECT branch_name, date_trunc('month', date)::DATE AS month_start, count(*) AS transactions,
    count(*) FILTER (file_date > date) AS late_rows, max(file_date - date)::INT AS max_delay_days,
    count(*) FILTER (file_date > last_day(date)) AS after_month_rows,
    coalesce(sum(commission) FILTER (file_date > last_day(date)), 0)::DECIMAL(28, 2) AS after_month_commission
FROM {ledger} JOIN {dated_files} USING (source_file)
WHERE date IS NOT NULL AND file_date IS NOT NULL
GROUP BY ALL
