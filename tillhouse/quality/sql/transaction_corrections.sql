WITH kept AS (
    SELECT *, ${net_amount} AS net
    FROM silver_transactions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id, ingestion_timestamp ORDER BY ${newest_version_first}
    )
),
pairs AS (
    SELECT *, lag(kept) OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp) AS earlier
    FROM kept
)
SELECT
    transaction_id,
    ingestion_timestamp,
    earlier.ingestion_timestamp AS previous_ingested,
    concat_ws(
        ',',
        CASE WHEN sale_ts IS DISTINCT FROM earlier.sale_ts THEN 'sale_ts' END,
        CASE WHEN product_id IS DISTINCT FROM earlier.product_id THEN 'product_id' END,
        CASE WHEN store_id IS DISTINCT FROM earlier.store_id THEN 'store_id' END,
        CASE WHEN customer_id IS DISTINCT FROM earlier.customer_id THEN 'customer_id' END,
        CASE WHEN quantity IS DISTINCT FROM earlier.quantity THEN 'quantity' END,
        CASE WHEN sale_amount IS DISTINCT FROM earlier.sale_amount THEN 'sale_amount' END,
        CASE WHEN is_return IS DISTINCT FROM earlier.is_return THEN 'is_return' END
    ) AS changed_columns,
    net - earlier.net AS net_change
FROM pairs
WHERE previous_ingested IS NOT NULL AND changed_columns <> ''
