SELECT *, count(*) OVER (PARTITION BY customer_id) AS staged_rows
FROM (${hashed_profiles})
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY profile_updated_ts DESC, ingestion_timestamp DESC, record_hash DESC
)
