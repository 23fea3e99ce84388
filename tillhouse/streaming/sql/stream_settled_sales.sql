WITH clock AS (SELECT max(ingestion_timestamp AT TIME ZONE 'UTC') AS now FROM silver_transactions)
SELECT totals.*, coalesce(sale_date + 1 + INTERVAL 72 HOURS <= now, false) AS settled
FROM (${stream_corrected_totals}) AS totals, clock
