SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY commission) - 1) // count(*) OVER ())::INT AS value_score
FROM (
    SELECT customer_phone_number, max(date) AS last_date, count(*) AS transactions,
        sum(commission)::DECIMAL(28, 2) AS commission
    FROM {ledger}
    WHERE customer_phone_number IS NOT NULL AND year(date) BETWEEN 2015 AND 2026
    GROUP BY ALL
)
