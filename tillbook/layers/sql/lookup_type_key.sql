SELECT transaction_id, transaction_type_key FROM {raw} LEFT JOIN {dim_transaction_type} USING (transaction_type)
