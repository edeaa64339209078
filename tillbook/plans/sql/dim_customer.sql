SELECT * EXCLUDE (branch_name, transactions)
FROM {customer_members}
WHERE customer_phone_number IS NOT NULL AND branch_key IS NOT NULL
