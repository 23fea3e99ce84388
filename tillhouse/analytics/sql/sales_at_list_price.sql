WITH purchases AS (
    SELECT *, sale_date AS snapshot_date
    FROM gold_transactions
    WHERE NOT is_return
        AND COLUMNS(['sale_date', 'store_id', 'product_id', 'quantity', 'sale_amount']) IS NOT NULL
)
SELECT
    store_id,
    date_trunc('month', sale_date)::DATE AS month,
    count(*) AS purchases,
    count(price) AS priced_purchases,
    sum(if(price IS NULL, 0, sale_amount)) AS paid_amount,
    sum(quantity * coalesce(price, 0)) AS list_amount,
    list_amount - paid_amount AS discount_amount
FROM purchases
ASOF LEFT JOIN (${list_prices}) USING (store_id, product_id, snapshot_date)
GROUP BY store_id, month
