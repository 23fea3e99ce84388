WITH raw AS (
    SELECT
        'POS' AS source_system, 'transaction_id' AS id_key, 'timestamp' AS time_key,
        payload, ingestion_timestamp
    FROM pos_raw
    UNION ALL
    SELECT 'ECOM', 'order_id', 'timestamp', payload, ingestion_timestamp FROM ecom_raw
    UNION ALL
    SELECT 'CRM', 'customer_id', 'updated_at', payload, ingestion_timestamp FROM crm_raw
),
parsed AS (
    SELECT *, fields[time_key] AS time_text FROM (SELECT *, ${payload_scalars} AS fields FROM raw)
)
SELECT
    source_system,
    CASE
        WHEN (${payload_object}) IS NULL THEN 'not_json_object'
        WHEN fields[id_key] IS NULL THEN 'missing_id'
        WHEN time_text IS NOT NULL AND (${iso_instant}) IS NULL THEN 'bad_timestamp'
    END AS reason,
    payload,
    ingestion_timestamp
FROM parsed
WHERE reason IS NOT NULL
