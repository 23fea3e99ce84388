-- Every row of a relation named deliveries as a sale; those that a load drops have a null id.
SELECT
    fields[if(is_till, 'transaction_id', 'order_id')] AS transaction_id,
    ${iso_instant} AS sale_ts,
    (sale_ts AT TIME ZONE 'UTC')::DATE AS sale_date,
    try_cast(regexp_extract(fields['product_id'], '^[+-]?\d+$') AS BIGINT) AS product_id,
    if(is_till, try_cast(regexp_extract(fields['store_id'], '\d+') AS BIGINT), 0) AS store_id,
    try_cast(regexp_extract(fields['customer_id'], '\d+') AS BIGINT) AS customer_id,
    coalesce(try_cast(regexp_extract(fields['quantity'], '^[+-]?\d+$') AS BIGINT), 1) AS quantity,
    try_cast(
        regexp_extract(fields[if(is_till, 'amount', 'total_amount')], '^[-+.\deE]+$')
        AS DECIMAL(38, 9)
    ) AS sale_amount,
    if(is_till, lower(fields['event_type']) = 'return', lower(fields['is_return']) = 'true') IS TRUE
        AS is_return,
    source_system,
    ingestion_timestamp
FROM (
    SELECT *, source_system = 'POS' AS is_till, fields['timestamp'] AS time_text
    FROM (SELECT *, ${payload_scalars} AS fields FROM deliveries)
)
