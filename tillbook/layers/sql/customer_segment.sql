SELECT customer_name, customer_phone_number, branch_name, transactions, customer_segment FROM {customer_members}
