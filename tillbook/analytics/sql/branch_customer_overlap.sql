WITH visits AS (
    SELECT customer_phone_number, branch_name, count(*) OVER (PARTITION BY branch_name) AS customers
    FROM {standardized}
    WHERE customer_phone_number IS NOT NULL
    GROUP BY customer_phone_number, branch_name
)
SELECT a.branch_name AS branch_a, b.branch_name AS branch_b, count(*) AS shared_customers,
    a.customers AS customers_a, b.customers AS customers_b, count(*) / (a.customers + b.customers - count(*)) AS overlap
FROM visits a JOIN visits b USING (customer_phone_number)
WHERE a.branch_name < b.branch_name
GROUP BY a.branch_name, b.branch_name, a.customers, b.customers
