WITH visits AS (
    SELECT customer_id, store_id, count(*) AS purchases, sum(coalesce(sale_amount, 0)) AS amount
    FROM gold_transactions
    WHERE NOT is_return AND customer_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    sum(if(store_id = 0, amount, 0)) AS online_amount,
    sum(if(store_id = 0, 0, amount)) AS store_amount,
    count(*) FILTER (store_id <> 0) AS stores_visited,
    first(store_id ORDER BY purchases DESC, store_id) FILTER (store_id <> 0) AS home_store_id,
    CASE stores_visited
        WHEN 0 THEN 'online_only'
        WHEN count(*) THEN 'store_only'
        ELSE 'both'
    END AS segment
FROM visits
GROUP BY customer_id
