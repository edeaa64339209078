-- One row per hand-keyed entry and silver rule.
UNPIVOT (
    SELECT entry_id, coalesce(COLUMNS(* EXCLUDE (entry_id)), false)
    FROM (
        SELECT entry_id,
            regexp_full_match(customer_phone_number, '01[0125][0-9]{8}') AS valid_phone,
            raw_commission IS NOT NULL AS commission_positive,
            true AS balance_positive,
            date IS NOT NULL AS valid_date,
            year(date) BETWEEN 2015 AND 2026 AS date_in_range,
            amount IS NOT NULL AS amount_not_null,
            balance IS NOT NULL AS balance_not_null,
            total_before IS NOT NULL AS before_not_null,
            amount >= 0 AS amount_positive,
            commission >= 0 AS commission_non_negative,
            balance >= 0 AS balance_non_negative,
            total_before >= 0 AS before_non_negative,
            transaction_type = 'external' OR commission > 0 AS receive_send_commission_positive,
            transaction_type != 'external' OR commission = 0 AS external_zero_commission,
            transaction_type != 'receive' OR balance > total_before AS receive_balance,
            transaction_type NOT IN ('send', 'external') OR balance <= total_before AS send_balance,
            balance <= 200000 AS balance_max_cap,
            transaction_type IN ('receive', 'send', 'external') AS transaction_type_valid
        FROM {ledger}
    )
) ON COLUMNS(* EXCLUDE (entry_id)) INTO NAME rule_name VALUE holds
