SELECT customer_key, customer_name, customer_phone_number, branch_name FROM {customer_members}
