WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id, source_system) AS deliveries
    FROM silver_transactions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id, source_system
        ORDER BY ingestion_timestamp DESC, sale_amount DESC
    )
)
SELECT
    transaction_id,
    pos.deliveries AS pos_rows,
    ecom.deliveries AS ecom_rows,
    pos.ingestion_timestamp AS pos_last_ingested,
    ecom.ingestion_timestamp AS ecom_last_ingested,
    pos.sale_amount AS pos_amount,
    ecom.sale_amount AS ecom_amount,
    CASE
        WHEN pos_last_ingested > ecom_last_ingested THEN 'POS'
        WHEN pos_last_ingested < ecom_last_ingested THEN 'ECOM'
        ELSE 'tie'
    END AS later_source
FROM latest AS pos
JOIN latest AS ecom USING (transaction_id)
WHERE pos.source_system = 'POS' AND ecom.source_system = 'ECOM'
