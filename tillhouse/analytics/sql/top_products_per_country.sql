WITH totals AS (
    SELECT
        country,
        product_id,
        sum(coalesce(quantity, 0))::BIGINT AS units,
        sum(coalesce(sale_amount, 0)) AS amount
    FROM gold_transactions
    LEFT JOIN (${current_countries}) USING (customer_id)
    WHERE NOT is_return AND year(sale_date) = 2024 AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY amount DESC, product_id))::INTEGER
        AS position,
    product_id,
    units AS total_quantity,
    amount AS total_sale_amount,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY country), 0) AS country_share
FROM totals
QUALIFY position <= 5
