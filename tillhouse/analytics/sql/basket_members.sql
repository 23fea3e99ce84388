SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, customer_id, sale_ts) AS basket, product_id
FROM (${transactions_latest})
WHERE NOT is_return AND COLUMNS(['store_id', 'customer_id', 'sale_ts', 'product_id']) IS NOT NULL
