WITH RECURSIVE runs AS (
    SELECT DATE '2024-12-26' + range::INTEGER AS run, run::TIMESTAMP AT TIME ZONE 'UTC' AS as_of
    FROM range(7)
),
seen AS MATERIALIZED (
    SELECT run, silver_transactions.* EXCLUDE (sale_ts, source_system)
    FROM runs
    JOIN silver_transactions
        ON ingestion_timestamp < as_of AND ingestion_timestamp >= as_of - INTERVAL 72 HOURS
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run, transaction_id ORDER BY ${newest_version_first}
    )
),
states AS (
    SELECT DATE '2024-12-25' AS run, *, 'kept' AS action FROM gold_transactions
    UNION ALL
    (
        WITH due AS (SELECT run FROM runs WHERE run = (SELECT max(run) + 1 FROM states)),
        facts AS (SELECT * EXCLUDE (run, action) FROM states),
        offers AS (SELECT * EXCLUDE (run) FROM seen SEMI JOIN due USING (run))
        SELECT (SELECT run FROM due), * FROM (${merged_facts}) WHERE EXISTS (SELECT * FROM due)
    )
)
SELECT
    run AS as_of_date,
    (SELECT count(*) FROM seen WHERE seen.run = runs.run) AS source_ids,
    count(*) FILTER (action = 'inserted') AS inserted_rows,
    count(*) FILTER (action = 'updated') AS updated_rows,
    count(action) AS total_rows,
    sum(${net_amount}) AS net_amount
FROM runs
LEFT JOIN states USING (run)
GROUP BY runs.run
