SELECT transaction_id, customer_key
FROM {standardized} LEFT JOIN {dim_customer} USING (customer_phone_number, customer_name)
