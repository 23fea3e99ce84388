SELECT 'transactions_transaction_id_not_null' AS check_name, *
FROM gold_transactions
WHERE transaction_id IS NULL
UNION ALL
SELECT 'transactions_customer_id_not_null', * FROM gold_transactions WHERE customer_id IS NULL
UNION ALL
SELECT 'transactions_sale_amount_non_negative', * FROM gold_transactions WHERE sale_amount < 0
UNION ALL
SELECT 'transactions_quantity_positive', *
FROM gold_transactions
WHERE NOT is_return AND (quantity > 0) IS NOT TRUE
UNION ALL
SELECT 'transactions_no_duplicate_transaction_id', *
FROM gold_transactions
QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
