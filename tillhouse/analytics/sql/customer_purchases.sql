SELECT *
FROM gold_transactions
WHERE NOT is_return AND customer_id IS NOT NULL AND sale_date IS NOT NULL
