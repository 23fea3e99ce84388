WITH prices AS (
    SELECT *, lag(price) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date) AS earlier
    FROM (${list_prices})
),
periods AS (
    SELECT *, max(snapshot_date) FILTER (price IS DISTINCT FROM earlier) OVER shelf AS valid_from
    FROM prices
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)
)
SELECT
    store_id,
    product_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY store_id, product_id ORDER BY valid_from) AS valid_to,
    price,
    first(earlier ORDER BY snapshot_date) AS previous_price,
    count(*) AS snapshot_days
FROM periods
GROUP BY store_id, product_id, valid_from, price
