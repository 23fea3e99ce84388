SELECT date_trunc('month', sale_date)::DATE AS month, sum(sale_amount) AS total_sale_amount
FROM gold_transactions
WHERE year(sale_date) = 2024 AND NOT is_return
GROUP BY ALL
