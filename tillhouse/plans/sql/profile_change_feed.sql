SELECT
    sent.customer_id,
    sent.profile_updated_ts,
    sent.record_hash,
    CASE
        WHEN count(held.customer_id) = 0 THEN 'new'
        WHEN bool_or(held.effective_start > sent.profile_updated_ts) THEN 'stale'
        WHEN bool_or(held.record_hash = sent.record_hash) THEN 'unchanged'
        ELSE 'changed'
    END AS action,
    sent.staged_rows
FROM (${newest_profiles}) AS sent
LEFT JOIN customer_profiles_scd AS held ON held.customer_id = sent.customer_id AND held.is_current
GROUP BY ALL
