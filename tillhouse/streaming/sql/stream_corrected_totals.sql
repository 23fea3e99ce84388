SELECT sale_date, store_id, count(*) AS transactions, sum(${net_amount}) AS net_amount
FROM (${transactions_latest})
GROUP BY ALL
