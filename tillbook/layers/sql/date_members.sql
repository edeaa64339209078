SELECT rank() OVER (ORDER BY date NULLS FIRST) AS date_key, date AS full_date FROM {standardized} GROUP BY date
