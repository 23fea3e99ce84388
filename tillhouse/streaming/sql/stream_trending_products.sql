WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOURS, sale_ts, 'UTC') - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM silver_transactions
    WHERE NOT is_return AND sale_ts IS NOT NULL AND product_id IS NOT NULL
),
totals AS (
    SELECT
        window_start,
        product_id,
        sum(quantity)::BIGINT AS total_quantity,
        sum(coalesce(sale_amount, 0)) AS total_sale_amount
    FROM windowed
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER best_first)::INTEGER AS position, * EXCLUDE (window_start)
FROM totals
WINDOW best_first AS (PARTITION BY window_start ORDER BY total_sale_amount DESC, product_id)
QUALIFY position <= 5
