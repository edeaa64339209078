SELECT transaction_id, file_date, year, month, day FROM {raw} JOIN {dated_files} USING (source_file)
