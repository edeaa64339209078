-- Raw rows with their standardized phone and their time, which must read back exactly as it was written.
SELECT *,
    CASE
        WHEN customer_phone_number LIKE '+20%' THEN '0' || substr(customer_phone_number, 4, 10)
        WHEN customer_phone_number LIKE '20%' AND length(customer_phone_number) = 12
            THEN '0' || right(customer_phone_number, 10)
        WHEN length(customer_phone_number) = 10 THEN '0' || customer_phone_number
        ELSE customer_phone_number
    END AS phone,
    CASE
        WHEN year(parsed) > 0
            AND timestamp_text IN (strftime(parsed, '%Y-%m-%d %H:%M:%S'), strftime(parsed, '%d/%m/%Y %H:%M:%S'))
        THEN parsed
    END AS local_time
FROM (SELECT *, try_strptime(timestamp_text, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']) AS parsed FROM {raw})
