SELECT * FROM {history} WHERE source_file IN (SELECT source_file FROM {dated_files:history} WHERE year < 2026)
