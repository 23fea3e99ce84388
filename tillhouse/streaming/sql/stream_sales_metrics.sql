SELECT
    sale_date,
    store_id,
    count(*) FILTER (NOT late) AS events,
    coalesce(sum(sale_amount) FILTER (NOT late AND NOT is_return), 0) AS gross_amount,
    coalesce(sum(sale_amount) FILTER (NOT late AND is_return), 0) AS return_amount,
    count(*) FILTER (late) AS late_events
FROM (SELECT *, ingestion_timestamp > sale_ts + INTERVAL 72 HOURS AS late FROM (${parse_pos}))
WHERE sale_ts IS NOT NULL
GROUP BY ALL
