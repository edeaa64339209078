SELECT * FROM {type_members} WHERE transaction_type IN ('receive', 'send', 'external')
