SELECT transaction_id, wallet_key FROM {raw} LEFT JOIN {dim_wallet} ON wallet_number = myphone
