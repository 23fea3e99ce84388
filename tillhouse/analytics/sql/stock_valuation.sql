SELECT
    snapshot_date,
    store_id,
    count(*) AS products,
    count(*) FILTER (quantity_on_hand <= 0) AS out_of_stock,
    count(*) - count(price) AS unpriced,
    sum(quantity_on_hand)::BIGINT AS units,
    sum(quantity_on_hand * coalesce(price, 0)) AS stock_value
FROM (${stock_counts})
GROUP BY ALL
