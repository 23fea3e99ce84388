SELECT DISTINCT ON (snapshot_date, store_id, product_id)
    snapshot_date, store_id, product_id, quantity_on_hand, price
FROM silver_inventory
WHERE COLUMNS(['snapshot_date', 'store_id', 'product_id', 'quantity_on_hand']) IS NOT NULL
ORDER BY ingestion_timestamp DESC, quantity_on_hand DESC, price DESC
