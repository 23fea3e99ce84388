WITH audited AS (
    SELECT *, row_number() OVER () AS number
    FROM gold_transactions
    WHERE ingestion_timestamp >= (SELECT min(ingestion_timestamp) FROM silver_transactions)
),
compared AS (
    SELECT
        fact.*,
        sent.ingestion_timestamp AS delivered,
        sent.sale_date IS NOT DISTINCT FROM fact.sale_date
            AND sent.product_id IS NOT DISTINCT FROM fact.product_id
            AND sent.store_id IS NOT DISTINCT FROM fact.store_id
            AND sent.customer_id IS NOT DISTINCT FROM fact.customer_id
            AND sent.quantity IS NOT DISTINCT FROM fact.quantity
            AND sent.sale_amount IS NOT DISTINCT FROM fact.sale_amount
            AND sent.is_return IS NOT DISTINCT FROM fact.is_return AS same
    FROM audited AS fact
    LEFT JOIN silver_transactions AS sent ON sent.transaction_id = fact.transaction_id
),
judged AS (
    SELECT
        * EXCLUDE (delivered, same),
        CASE
            WHEN count(delivered) = 0 THEN 'no_delivery'
            WHEN bool_or(same) THEN 'restamped'
            ELSE 'altered'
        END AS problem,
        max(delivered) AS last_delivered,
        bool_or(delivered > ingestion_timestamp) IS TRUE AS repairable,
        bool_or(same AND delivered = ingestion_timestamp) IS TRUE AS traced
    FROM compared
    GROUP BY ALL
)
SELECT * EXCLUDE (number, traced) FROM judged WHERE NOT traced
