WITH deliveries AS (${raw_sales}),
fates AS (
    SELECT
        *,
        CASE
            WHEN transaction_id IS NULL THEN 'dropped'
            WHEN row_number() OVER versions = 1 THEN 'surviving'
            ELSE 'superseded'
        END AS fate
    FROM (${typed_sales})
    WINDOW versions AS (PARTITION BY transaction_id ORDER BY ${newest_version_first})
)
SELECT
    source_system,
    (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS ingestion_date,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'surviving') AS surviving_rows,
    sum(if(fate = 'surviving', ${net_amount}, 0)) AS surviving_net
FROM fates
GROUP BY ALL
