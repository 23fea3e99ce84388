SELECT *
FROM (${latest_transactions})
WHERE transaction_id IS NOT NULL
    AND customer_id IS NOT NULL
    AND (sale_amount < 0) IS NOT TRUE
    AND (is_return IS NOT FALSE OR quantity > 0)
