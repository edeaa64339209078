SELECT * EXCLUDE (entry_id) FROM {exports} JOIN {dated_files:exports} USING (source_file)
