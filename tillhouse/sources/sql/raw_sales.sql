SELECT 'POS' AS source_system, payload, ingestion_timestamp FROM pos_raw
UNION ALL
SELECT 'ECOM', payload, ingestion_timestamp FROM ecom_raw
