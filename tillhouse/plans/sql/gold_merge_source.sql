SELECT * EXCLUDE (sale_ts, source_system)
FROM (${transactions_latest})
WHERE ingestion_timestamp >= TIMESTAMPTZ '2024-12-29 00:00:00Z'
