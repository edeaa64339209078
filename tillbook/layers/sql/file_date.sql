SELECT transaction_id, source_file, file_date FROM {raw} JOIN {dated_files} USING (source_file)
