WITH sales AS (
    SELECT store_id, sale_date AS sold_on, sum(${net_amount}) AS net
    FROM gold_transactions
    GROUP BY ALL
)
SELECT
    store_id,
    sale_date,
    sum(if(sold_on = sale_date, net, 0)) AS net_day,
    sum(if(sold_on BETWEEN sale_date - 6 AND sale_date, net, 0)) AS net_7_days,
    sum(if(sold_on BETWEEN sale_date - 27 AND sale_date, net, 0)) AS net_28_days,
    sum(if(sold_on BETWEEN '2024-01-01' AND sale_date, net, 0)) AS net_year_to_date
FROM (${store_days})
JOIN sales USING (store_id)
GROUP BY ALL
