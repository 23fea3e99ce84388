SELECT
    try_cast(regexp_extract(fields['customer_id'], '\d+') AS BIGINT) AS customer_id,
    fields['country'] AS country,
    try_cast(regexp_extract(fields['registration_date'], '^\d{4}-\d\d-\d\d$') AS DATE)
        AS registration_date,
    coalesce(fields['membership_tier'], fields['loyalty_tier'], fields['loyalty_status'])
        AS loyalty_tier,
    coalesce(${iso_instant}, ingestion_timestamp) AS profile_updated_ts,
    ingestion_timestamp
FROM (
    SELECT *, fields['updated_at'] AS time_text
    FROM (SELECT ingestion_timestamp, ${payload_scalars} AS fields FROM crm_raw)
)
WHERE fields['customer_id'] IS NOT NULL
