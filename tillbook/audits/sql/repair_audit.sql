SELECT branch_name, year(date)::INT AS year, count(*) AS transactions,
    count(*) FILTER (raw_phone != customer_phone_number) AS phones_rewritten,
    count(*) FILTER (raw_commission < 0 OR raw_balance < 0) AS signs_fixed,
    count(balance) - count(raw_balance) AS balances_filled, count(amount) - count(raw_amount) AS amounts_inferred,
    coalesce(sum(amount) FILTER (raw_amount IS NULL), 0)::DECIMAL(28, 2) AS inferred_amount,
    count(*) FILTER (raw_commission IS NULL OR commission != abs(raw_commission)) AS fees_changed,
    count(*) - count(amount + balance + total_before) AS left_incomplete
FROM {ledger}
GROUP BY ALL
