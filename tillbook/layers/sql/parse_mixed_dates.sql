SELECT transaction_id, timestamp_text, local_time::DATE AS date FROM {timed}
