SELECT
    date_trunc('hour', sale_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    country,
    loyalty_tier,
    count(*) AS events,
    sum(${net_amount}) AS net_amount
FROM silver_transactions
LEFT JOIN (${current_countries}) USING (customer_id)
WHERE sale_ts IS NOT NULL
GROUP BY ALL
