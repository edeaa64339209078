SELECT transaction_id, raw_phone, customer_phone_number FROM {standardized}
