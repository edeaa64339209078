SELECT myphone, ranked, transaction_id, recorded_opening AS total_before FROM {sequenced}
