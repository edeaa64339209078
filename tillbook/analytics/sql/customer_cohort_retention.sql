WITH cohorts AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY customer_phone_number))::DATE AS cohort_month
    FROM {ledger}
    WHERE customer_phone_number IS NOT NULL AND year(date) BETWEEN 2015 AND 2026
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_phone_number) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_phone_number) AS active_customers, active_customers / cohort_size AS retention,
    sum(commission)::DECIMAL(28, 2) AS commission
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
