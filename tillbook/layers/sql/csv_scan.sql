SELECT * EXCLUDE (entry_id, source_file) FROM {exports}
