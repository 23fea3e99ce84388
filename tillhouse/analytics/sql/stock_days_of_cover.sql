WITH latest AS (
    SELECT DISTINCT ON (store_id, product_id) store_id, product_id, snapshot_date, quantity_on_hand
    FROM (${stock_counts})
    WHERE snapshot_date <= '2024-11-30'
    ORDER BY snapshot_date DESC
),
sales AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS sold
    FROM gold_transactions
    WHERE NOT is_return AND sale_date BETWEEN '2024-11-03' AND '2024-11-30'
    GROUP BY ALL
)
SELECT
    latest.*,
    coalesce(sold, 0) AS units_sold,
    CASE WHEN sold > 0 THEN 28 * greatest(quantity_on_hand, 0) / sold END AS days_of_cover
FROM latest
LEFT JOIN sales USING (store_id, product_id)
