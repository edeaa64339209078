SELECT NULL::BIGINT AS entry_id, * EXCLUDE (correction_id) FROM {merge_corrections}
