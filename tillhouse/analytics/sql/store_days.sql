SELECT store_id, DATE '2024-01-01' + unnest(range(366))::INTEGER AS sale_date
FROM (SELECT DISTINCT store_id FROM gold_transactions WHERE store_id IS NOT NULL)
