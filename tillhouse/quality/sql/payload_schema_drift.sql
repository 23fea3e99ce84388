WITH raw AS (
    ${raw_sales}
    UNION ALL
    SELECT 'CRM', payload, ingestion_timestamp FROM crm_raw
    UNION ALL
    SELECT 'ERP', payload, ingestion_timestamp FROM inventory_raw
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_system) AS objects
    FROM (SELECT *, list_distinct(json_keys(${payload_object})) AS names FROM raw)
    WHERE names IS NOT NULL
)
SELECT
    source_system,
    field_name,
    count(*) AS row_count,
    count(*) / max(objects) AS row_share,
    min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen
FROM (SELECT *, unnest(names) AS field_name FROM objects)
GROUP BY ALL
