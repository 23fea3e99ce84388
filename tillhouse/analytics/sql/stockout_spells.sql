WITH days AS (
    SELECT
        *,
        lead(snapshot_date) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date)
            IS NOT DISTINCT FROM snapshot_date + 1 AS counted_next_day
    FROM (${stock_counts})
),
empty_days AS (
    SELECT *, snapshot_date - (row_number() OVER shelf)::INTEGER AS spell
    FROM days
    WHERE quantity_on_hand <= 0
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)
)
SELECT
    store_id,
    product_id,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count(*)::INTEGER AS days,
    bool_and(counted_next_day) AS restocked
FROM empty_days
GROUP BY store_id, product_id, spell
