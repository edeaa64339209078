SELECT rule.key AS rule_name, count(*) FILTER (rule.value) AS passed, count(*) - passed AS failed
FROM (
    SELECT unnest(map_entries(MAP {
        'valid_transaction_id': transaction_id IS NOT NULL,
        'valid_customer_key': customer_key IS NOT NULL,
        'valid_wallet_key': wallet_key IS NOT NULL,
        'valid_date_key': date_key IS NOT NULL,
        'valid_transaction_type_key': transaction_type_key IS NOT NULL,
        'amount_not_null': amount IS NOT NULL,
        'balance_not_null': balance IS NOT NULL,
        'amount_non_negative': amount >= 0,
        'commission_non_negative': commission >= 0,
        'balance_range': balance BETWEEN 0 AND 200000
    })) AS rule
    FROM {keyed_ledger:backlog}
)
GROUP BY rule_name
