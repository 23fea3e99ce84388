WITH counts AS (${stock_counts}),
days AS (
    SELECT
        store_id,
        product_id,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM counts
    GROUP BY store_id, product_id
)
SELECT
    store_id,
    product_id,
    days.snapshot_date AS stock_date,
    counts.quantity_on_hand,
    priced.price,
    (days.snapshot_date - counts.snapshot_date)::INTEGER AS days_stale
FROM days
ASOF LEFT JOIN counts USING (store_id, product_id, snapshot_date)
ASOF LEFT JOIN (SELECT * FROM counts WHERE price IS NOT NULL) AS priced
    USING (store_id, product_id, snapshot_date)
