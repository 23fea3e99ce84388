WITH ids AS (
    SELECT customer_id, store_id, product_id, count(*) OVER () AS total_rows FROM gold_transactions
)
SELECT dimension, id, count(*) AS estimated_rows, total_rows
FROM (UNPIVOT ids ON customer_id, store_id, product_id INTO NAME dimension VALUE id)
GROUP BY dimension, id, total_rows
HAVING 100 * estimated_rows >= total_rows
