SELECT
    store_id,
    lag(ingestion_timestamp) OVER (PARTITION BY store_id ORDER BY ingestion_timestamp)
        AS silent_from,
    ingestion_timestamp AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM silver_transactions
WHERE source_system = 'POS' AND store_id IS NOT NULL
QUALIFY silent_until > silent_from + INTERVAL 12 HOURS
