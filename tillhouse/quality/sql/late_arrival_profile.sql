WITH lags AS (
    SELECT
        *,
        epoch_us(ingestion_timestamp) - epoch_us(sale_ts) AS micros,
        ingestion_timestamp = min(ingestion_timestamp) OVER (PARTITION BY transaction_id)
            AS is_first
    FROM silver_transactions
)
SELECT
    source_system,
    if(micros < 0, -1, micros // 86400000000) AS lag_days,
    count(*) AS row_count,
    count(*) FILTER (is_first) AS first_deliveries,
    sum(row_count) OVER (PARTITION BY source_system ORDER BY lag_days)
        / sum(row_count) OVER (PARTITION BY source_system) AS cumulative_share
FROM lags
WHERE sale_ts IS NOT NULL
GROUP BY source_system, lag_days
