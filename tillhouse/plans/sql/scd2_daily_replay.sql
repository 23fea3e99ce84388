WITH RECURSIVE daily AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT
            *, dense_rank() OVER (ORDER BY (ingestion_timestamp AT TIME ZONE 'UTC')::DATE) AS turn
        FROM (${hashed_profiles})
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY turn, customer_id
        ORDER BY profile_updated_ts DESC, ingestion_timestamp DESC, record_hash DESC
    )
),
states AS (
    SELECT 0 AS turn, * FROM customer_profiles_scd
    UNION ALL
    (
        WITH history AS (SELECT * EXCLUDE (turn) FROM states),
        updates AS (SELECT * FROM daily WHERE turn = (SELECT max(turn) + 1 FROM states))
        SELECT (SELECT max(turn) FROM updates) AS next_turn, * EXCLUDE (action)
        FROM (${updated_history})
        WHERE EXISTS (SELECT * FROM updates)
    )
)
SELECT * EXCLUDE (turn) FROM states QUALIFY turn = max(turn) OVER ()
