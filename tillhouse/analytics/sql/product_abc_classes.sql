WITH totals AS (
    SELECT product_id, sum(sale_amount) AS amount
    FROM gold_transactions
    WHERE NOT is_return AND year(sale_date) = 2024 AND product_id IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
)
SELECT
    product_id,
    amount AS total_sale_amount,
    row_number() OVER best_first AS position,
    (sum(amount) OVER best_first)::DOUBLE / sum(amount) OVER () AS cumulative_share,
    CASE
        WHEN 100 * (sum(amount) OVER best_first - amount) < 80 * sum(amount) OVER () THEN 'A'
        WHEN 100 * (sum(amount) OVER best_first - amount) < 95 * sum(amount) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM totals
WINDOW best_first AS (ORDER BY amount DESC, product_id)
