WITH judged AS (
    SELECT
        *,
        source_system = 'POS'
            AND (ingestion_timestamp AT TIME ZONE 'UTC')::DATE = '2024-12-29' AS withdrawn
    FROM silver_transactions
),
facts AS (
    SELECT
        *,
        EXISTS (
            SELECT *
            FROM judged
            WHERE withdrawn
                AND transaction_id = fact.transaction_id
                AND ingestion_timestamp = fact.ingestion_timestamp
        ) AS affected
    FROM gold_transactions AS fact
),
remaining AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (sale_ts, source_system, withdrawn)
    FROM judged
    WHERE NOT withdrawn
    ORDER BY ${newest_version_first}
)
SELECT * EXCLUDE (affected) FROM facts WHERE NOT affected
UNION ALL
SELECT remaining.* FROM facts JOIN remaining USING (transaction_id) WHERE affected
