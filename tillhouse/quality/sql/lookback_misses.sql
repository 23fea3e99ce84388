SELECT
    transaction_id,
    if(gold_ingested IS NULL, 'missing', 'outdated') AS problem,
    ingestion_timestamp AS silver_ingested,
    gold_ingested,
    sale_date,
    sale_amount
FROM (${transactions_latest})
LEFT JOIN (
    SELECT transaction_id, max(ingestion_timestamp) AS gold_ingested
    FROM gold_transactions
    GROUP BY ALL
) USING (transaction_id)
WHERE ingestion_timestamp < TIMESTAMPTZ '2024-12-29 00:00:00Z'
    AND (gold_ingested IS NULL OR gold_ingested < ingestion_timestamp)
