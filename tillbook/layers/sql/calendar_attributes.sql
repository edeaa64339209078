SELECT DISTINCT date, day(date)::INT AS day, month(date)::INT AS month, monthname(date) AS month_name,
    quarter(date)::INT AS quarter, year(date)::INT AS year, (dayofweek(date) + 1)::INT AS day_of_week,
    dayname(date) AS day_of_week_name
FROM {standardized}
