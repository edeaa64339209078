SELECT transaction_id, date_key FROM {standardized} LEFT JOIN {dim_date} ON full_date = date
