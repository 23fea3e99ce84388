WITH resumed AS (${bronze_to_silver_transactions}),
replayed AS (FROM resumed WHERE ingestion_timestamp < TIMESTAMPTZ '2024-12-29 00:00:00Z')
SELECT 'before' AS stage, * FROM (${stream_corrected_totals})
UNION ALL
SELECT 'replayed', *
FROM (WITH silver_transactions AS (FROM replayed) FROM (${stream_corrected_totals}))
UNION ALL
SELECT 'resumed', *
FROM (WITH silver_transactions AS (FROM resumed) FROM (${stream_corrected_totals}))
