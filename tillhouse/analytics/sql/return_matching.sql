WITH purchases AS (
    SELECT customer_id, product_id, sale_date, max(transaction_id) AS purchase_id
    FROM gold_transactions
    WHERE NOT is_return
    GROUP BY ALL
)
SELECT
    transaction_id, customer_id, product_id, returned.sale_date, sale_amount, purchase_id,
    purchases.sale_date AS purchase_date,
    (returned.sale_date - purchases.sale_date)::INTEGER AS days_since_purchase
FROM (SELECT * FROM gold_transactions WHERE is_return) AS returned
ASOF LEFT JOIN purchases USING (customer_id, product_id, sale_date)
