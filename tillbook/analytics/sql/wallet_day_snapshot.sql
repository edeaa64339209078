SELECT branch_name, date, myphone, first(total_before ORDER BY ranked) AS wallet_start,
    last(if(is_cashout_row, 0, balance) ORDER BY ranked) AS wallet_end, count(*) AS transactions,
    coalesce(sum(amount) FILTER (transaction_type = 'receive'), 0)::DECIMAL(28, 2) AS received,
    coalesce(sum(amount) FILTER (transaction_type = 'send'), 0)::DECIMAL(28, 2) AS sent,
    coalesce(sum(amount) FILTER (transaction_type = 'external'), 0)::DECIMAL(28, 2) AS external_sum,
    coalesce(sum(balance) FILTER (is_cashout_row), 0)::DECIMAL(28, 2) AS cashed_out
FROM {ledger}
WHERE branch_name IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
