WITH RECURSIVE people AS (
    SELECT *, nullif(translate(
        regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ), '') AS folded
    FROM {customer_members}
    WHERE customer_phone_number IS NOT NULL AND branch_key IS NOT NULL
), links (a, b) AS (
    SELECT a.customer_key, b.customer_key FROM people a JOIN people b USING (customer_phone_number)
    UNION ALL
    SELECT a.customer_key, b.customer_key FROM people a JOIN people b USING (branch_key, folded)
), reach (customer_key, other) AS (
    SELECT customer_key, customer_key FROM people
    UNION
    SELECT customer_key, b FROM reach JOIN links ON other = a
)
SELECT customer_key, identity_key, count(*) OVER person AS members,
    count(DISTINCT customer_phone_number) OVER person AS phones,
    (sum(transactions) OVER person)::BIGINT AS transactions,
    if(sum(transactions) OVER person >= 2880, 'VIP', 'Normal') AS identity_segment
FROM people JOIN (SELECT customer_key, min(other) AS identity_key FROM reach GROUP BY ALL) USING (customer_key)
WINDOW person AS (PARTITION BY identity_key)
