WITH active AS (
    SELECT DISTINCT branch_name, date FROM {standardized}
    WHERE branch_name IS NOT NULL AND year(date) BETWEEN 2015 AND 2026
), gaps AS (
    SELECT branch_name, date + 1 AS first_missing,
        lead(date) OVER (PARTITION BY branch_name ORDER BY date) - 1 AS last_missing
    FROM active
)
SELECT *, (last_missing - first_missing + 1)::INT AS missing_days,
    (SELECT count(DISTINCT date) FROM active WHERE date BETWEEN first_missing AND last_missing)::INT
        AS days_others_active
FROM gaps
WHERE first_missing <= last_missing
