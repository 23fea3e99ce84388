SELECT
    product_id, sum(quantity)::BIGINT AS total_quantity_sold, sum(sale_amount) AS total_sale_amount
FROM gold_transactions
WHERE year(sale_date) = 2024 AND NOT is_return
GROUP BY ALL
ORDER BY total_sale_amount DESC NULLS LAST, product_id NULLS LAST
LIMIT 5
