SELECT * EXCLUDE (broken_rules, route) FROM {stream_standardize} WHERE route = 'accepted'
