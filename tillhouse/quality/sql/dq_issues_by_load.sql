SELECT
    (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS ingestion_date,
    if(store_id = 0, 'online', 'store') AS channel,
    check_name,
    count(*) AS row_count,
    sum(${net_amount}) AS net_amount
FROM (${dq_violations})
GROUP BY ALL
