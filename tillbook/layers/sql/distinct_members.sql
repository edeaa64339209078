SELECT branch_name, transaction_type, date, myphone, dimension
FROM (
    SELECT 'branch' AS dimension, branch_name FROM {raw}
    UNION BY NAME SELECT 'transaction_type' AS dimension, transaction_type FROM {raw}
    UNION BY NAME SELECT 'date' AS dimension, date FROM {standardized}
    UNION BY NAME SELECT 'wallet' AS dimension, myphone, branch_name FROM {raw}
)
