SELECT * FROM {wallet_members} WHERE wallet_prefix IN ('010', '012') AND branch_key IS NOT NULL
