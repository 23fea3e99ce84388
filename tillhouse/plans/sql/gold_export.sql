WITH merged AS (${gold_merge}),
sales AS (
    SELECT 'transactions' AS dataset, * FROM merged
    UNION ALL BY NAME
    SELECT 'transactions_latest' AS dataset, * FROM (${transactions_latest})
),
profiles AS (WITH gold_transactions AS (FROM merged) SELECT * FROM (${gold_customer_profiles}))
SELECT
    dataset, sale_date, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    sum(${net_amount}) AS net_amount, NULL AS active_rows
FROM sales
GROUP BY dataset, sale_date
UNION ALL
SELECT
    'customer_profiles', NULL, count(*), count(DISTINCT customer_id), NULL,
    count(*) FILTER (is_active)
FROM profiles
HAVING count(*) > 0
