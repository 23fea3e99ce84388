WITH instants AS (
    SELECT *
    FROM (${hashed_profiles})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, profile_updated_ts
        ORDER BY ingestion_timestamp DESC, record_hash DESC
    )
),
starts AS (
    SELECT *
    FROM instants
    QUALIFY record_hash IS DISTINCT FROM
        lag(record_hash) OVER (PARTITION BY customer_id ORDER BY profile_updated_ts)
)
SELECT
    customer_id, country, registration_date, loyalty_tier,
    profile_updated_ts AS effective_start,
    lead(profile_updated_ts) OVER timeline AS effective_end,
    effective_end IS NULL AS is_current,
    record_hash,
    ingestion_timestamp
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY profile_updated_ts)
