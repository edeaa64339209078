SELECT branch_name, date_trunc('month', date)::DATE AS month_start, count(*) AS transactions,
    sum(abs(raw_commission))::DECIMAL(28, 2) AS recorded_fees, sum(commission)::DECIMAL(28, 2) AS due_fees,
    count(*) FILTER (abs(raw_commission) < commission) AS undercharged_rows,
    sum(greatest(commission - abs(raw_commission), 0))::DECIMAL(28, 2) AS undercharged,
    count(*) FILTER (abs(raw_commission) > commission) AS overcharged_rows,
    sum(greatest(abs(raw_commission) - commission, 0))::DECIMAL(28, 2) AS overcharged
FROM {ledger}
WHERE raw_commission IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
