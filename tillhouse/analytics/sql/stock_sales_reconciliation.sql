WITH spans AS (
    SELECT
        *,
        lag(snapshot_date) OVER shelf AS opened,
        quantity_on_hand - lag(quantity_on_hand) OVER shelf AS growth
    FROM (${stock_counts})
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)
    QUALIFY opened IS NOT NULL
),
explained AS (
    SELECT spans.*, coalesce(sum(if(is_return, -quantity, quantity)), 0) AS units_out
    FROM spans
    LEFT JOIN gold_transactions AS sale
        ON sale.store_id = spans.store_id
        AND sale.product_id = spans.product_id
        AND sale_date > opened
        AND sale_date <= snapshot_date
    GROUP BY ALL
)
SELECT
    store_id,
    product_id,
    count(*) AS intervals,
    sum(units_out)::BIGINT AS net_units_sold,
    sum(greatest(growth + units_out, 0))::BIGINT AS units_gained,
    sum(greatest(-growth - units_out, 0))::BIGINT AS units_lost
FROM explained
GROUP BY ALL
