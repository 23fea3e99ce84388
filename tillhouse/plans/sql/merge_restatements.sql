WITH facts AS (SELECT * FROM gold_transactions),
offers AS (${gold_merge_source}),
moves AS (
    SELECT sale_date, true AS added, ${net_amount} AS net
    FROM (${merged_facts})
    WHERE action <> 'kept'
    UNION ALL
    SELECT sale_date, false, -(${net_amount})
    FROM facts
    SEMI JOIN offers
        ON offers.transaction_id = facts.transaction_id
        AND offers.ingestion_timestamp > facts.ingestion_timestamp
)
SELECT
    sale_date,
    count(*) FILTER (added) AS rows_added,
    count(*) FILTER (NOT added) AS rows_removed,
    sum(net) AS net_change
FROM moves
GROUP BY sale_date
