SELECT DISTINCT ON (snapshot_date, store_id, product_id) snapshot_date, store_id, product_id, price
FROM silver_inventory
WHERE COLUMNS(['snapshot_date', 'store_id', 'product_id', 'price']) IS NOT NULL
ORDER BY ingestion_timestamp DESC, price DESC
