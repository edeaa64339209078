SELECT transaction_id, source_file FROM {exports}
