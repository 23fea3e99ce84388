SELECT
    product_id,
    if(store_id = 0, 'online', 'store') AS channel,
    coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
    coalesce(sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned,
    coalesce(sum(sale_amount) FILTER (NOT is_return), 0) AS amount_sold,
    coalesce(sum(sale_amount) FILTER (is_return), 0) AS amount_returned,
    CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate
FROM gold_transactions
WHERE product_id IS NOT NULL AND is_return IS NOT NULL
GROUP BY product_id, channel
