SELECT DISTINCT source_file,
    try_cast(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv', 1) AS DATE) AS file_date,
    year(file_date)::INT AS year, month(file_date)::INT AS month, day(file_date)::INT AS day
FROM {raw}
