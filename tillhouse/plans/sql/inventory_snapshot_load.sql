SELECT
    file_date AS snapshot_date,
    try_cast(regexp_extract(fields['product_id'], '^[+-]?\d+$') AS BIGINT) AS product_id,
    try_cast(regexp_extract(fields['store_id'], '\d+') AS BIGINT) AS store_id,
    fields['product_name'] AS product_name,
    try_cast(regexp_extract(fields['quantity_on_hand'], '^[+-]?\d+$') AS BIGINT)
        AS quantity_on_hand,
    try_cast(regexp_extract(fields['price'], '^[-+.\deE]+$') AS DECIMAL(38, 9)) AS price,
    ingestion_timestamp
FROM (SELECT *, ${payload_scalars} AS fields FROM inventory_raw)
WHERE snapshot_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_date, store_id, product_id
    ORDER BY ingestion_timestamp DESC, product_name DESC, quantity_on_hand DESC, price DESC
)
