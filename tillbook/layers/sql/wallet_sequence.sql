SELECT myphone, ranked, transaction_id FROM {sequenced}
