WITH signs AS (
    SELECT 'POS' AS feed, ingestion_timestamp FROM pos_raw
    UNION SELECT 'ECOM', ingestion_timestamp FROM ecom_raw
    UNION SELECT 'CRM', ingestion_timestamp FROM crm_raw
    UNION SELECT 'ERP', ingestion_timestamp FROM inventory_raw
),
checks AS (
    SELECT
        source_system,
        checked_at,
        (
            SELECT max(ingestion_timestamp)
            FROM signs
            WHERE feed = source_system AND ingestion_timestamp <= checked_at
        ) AS last_seen,
        hours
    FROM
        (VALUES ('POS', 1), ('ECOM', 2), ('CRM', 26), ('ERP', 26)) AS feeds (source_system, hours),
        generate_series(
            TIMESTAMPTZ '2024-12-02 00:00:00Z', TIMESTAMPTZ '2025-01-02 00:00:00Z', INTERVAL 1 HOUR
        ) AS times (checked_at)
),
verdicts AS (
    SELECT *, (last_seen + to_hours(hours) >= checked_at) IS TRUE AS alive FROM checks
),
awaiting AS (
    SELECT
        *,
        min(checked_at) FILTER (alive)
            OVER (PARTITION BY source_system ORDER BY checked_at DESC) AS cleared_at
    FROM verdicts
)
SELECT
    source_system, min(checked_at) AS raised_at, first(last_seen ORDER BY checked_at) AS last_seen,
    cleared_at
FROM awaiting
WHERE NOT alive
GROUP BY source_system, cleared_at
