-- A relation named history after a relation named updates, with what happened to each row.
WITH fresh AS (
    SELECT *
    FROM updates
    ANTI JOIN history
        ON history.customer_id = updates.customer_id
        AND history.is_current
        AND history.effective_start > updates.profile_updated_ts
)
SELECT
    history.* REPLACE (
        coalesce(fresh.profile_updated_ts, history.effective_end) AS effective_end,
        history.is_current AND fresh.customer_id IS NULL AS is_current
    ),
    if(fresh.customer_id IS NULL, 'kept', 'closed') AS action
FROM history
LEFT JOIN fresh
    ON fresh.customer_id = history.customer_id
    AND history.is_current
    AND fresh.record_hash <> history.record_hash
UNION ALL
SELECT
    customer_id, country, registration_date, loyalty_tier, profile_updated_ts, NULL, true,
    record_hash, ingestion_timestamp, 'opened'
FROM fresh
ANTI JOIN (SELECT * FROM history WHERE is_current) USING (customer_id, record_hash)
