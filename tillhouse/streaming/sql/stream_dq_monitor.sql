WITH deliveries AS (SELECT 'POS' AS source_system, payload, ingestion_timestamp FROM pos_raw)
SELECT
    date_trunc('hour', ingestion_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS messages,
    count(*) - count(transaction_id) AS missing_id,
    count(transaction_id) FILTER (customer_id IS NULL) AS null_customer,
    count(transaction_id) FILTER (sale_amount < 0) AS negative_amount,
    count(transaction_id) FILTER (NOT is_return AND quantity <= 0) AS bad_quantity,
    if(missing_id + null_customer + negative_amount + bad_quantity > 0, 'FAIL', 'PASS') AS status
FROM (${typed_sales})
GROUP BY hour_start
