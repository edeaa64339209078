-- The rebuilt fact, with each key translated to the one that its member keeps or is given.
WITH members (is_old, kind, key, member) AS (
    SELECT true, 'customer', customer_key, [customer_name, customer_phone_number, branch_name]
    FROM {dim_customer:distinct_history} JOIN {dim_branch:distinct_history} USING (branch_key)
    UNION ALL SELECT false, 'customer', customer_key, [customer_name, customer_phone_number, branch_name]
    FROM {dim_customer:corrected_history} JOIN {dim_branch:corrected_history} USING (branch_key)
    UNION ALL SELECT true, 'wallet', wallet_key, [wallet_number, branch_name]
    FROM {dim_wallet:distinct_history} JOIN {dim_branch:distinct_history} USING (branch_key)
    UNION ALL SELECT false, 'wallet', wallet_key, [wallet_number, branch_name]
    FROM {dim_wallet:corrected_history} JOIN {dim_branch:corrected_history} USING (branch_key)
    UNION ALL SELECT true, 'date', date_key, [full_date::VARCHAR] FROM {dim_date:distinct_history}
    UNION ALL SELECT false, 'date', date_key, [full_date::VARCHAR] FROM {dim_date:corrected_history}
    UNION ALL SELECT true, 'type', transaction_type_key, [transaction_type] FROM {dim_transaction_type:distinct_history}
    UNION ALL SELECT false, 'type', transaction_type_key, [transaction_type]
    FROM {dim_transaction_type:corrected_history}
), paired AS (
    SELECT kind, max(key) FILTER (is_old) AS old_key, max(key) FILTER (NOT is_old) AS rebuilt_key
    FROM members
    GROUP BY kind, member
), keys AS (
    SELECT kind, rebuilt_key, coalesce(
        old_key,
        coalesce(max(old_key) OVER (PARTITION BY kind), 0)
            + row_number() OVER (PARTITION BY kind, old_key IS NULL ORDER BY rebuilt_key)
    ) AS key
    FROM paired
), updated AS (
    SELECT
        fact.* REPLACE (c.key AS customer_key, w.key AS wallet_key, d.key AS date_key, t.key AS transaction_type_key),
        customer_segment
    FROM {fact_transactions:corrected_history} fact
    JOIN {dim_customer:corrected_history} customer ON customer.customer_key = fact.customer_key
    JOIN keys c ON c.kind = 'customer' AND c.rebuilt_key = fact.customer_key
    JOIN keys w ON w.kind = 'wallet' AND w.rebuilt_key = fact.wallet_key
    JOIN keys d ON d.kind = 'date' AND d.rebuilt_key = fact.date_key
    JOIN keys t ON t.kind = 'type' AND t.rebuilt_key = fact.transaction_type_key
)
SELECT n.*, CASE
    WHEN o.amount IS NULL THEN 'added'
    WHEN (o.date_key, o.transaction_type_key, o.amount, o.total_balance_after_transaction, o.commission)
        = (n.date_key, n.transaction_type_key, n.amount, n.total_balance_after_transaction, n.commission)
        THEN 'unchanged'
    ELSE 'changed'
END AS change_type
FROM updated n LEFT JOIN {fact_transactions:distinct_history} o USING (transaction_id, customer_key, wallet_key)
