SELECT DISTINCT * FROM {history}
