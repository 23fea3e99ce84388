WITH sides AS (
    SELECT true AS in_silver, sale_date, store_id, ${net_amount} AS net
    FROM (${transactions_latest})
    UNION ALL
    SELECT false, sale_date, store_id, ${net_amount} FROM gold_transactions
)
SELECT
    sale_date,
    if(store_id = 0, 'online', 'store') AS channel,
    count(*) FILTER (in_silver) AS silver_rows,
    count(*) FILTER (NOT in_silver) AS gold_rows,
    sum(if(in_silver, net, 0)) AS silver_net,
    sum(if(in_silver, 0, net)) AS gold_net,
    gold_net - silver_net AS net_difference,
    CASE
        WHEN gold_rows = 0 THEN 'silver_only'
        WHEN silver_rows = 0 THEN 'gold_only'
        WHEN silver_rows = gold_rows AND silver_net = gold_net THEN 'balanced'
        ELSE 'different'
    END AS status
FROM sides
GROUP BY sale_date, channel
