SELECT * EXCLUDE (step) FROM {refresh_outcome:exports}
