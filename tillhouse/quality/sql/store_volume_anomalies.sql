WITH counts AS (SELECT store_id, sale_date, count(*) AS sales FROM gold_transactions GROUP BY ALL),
compared AS (
    SELECT
        days.store_id,
        days.sale_date,
        coalesce(max(sales) FILTER (weeks_back = 0), 0) AS row_count,
        coalesce(sum(sales) FILTER (weeks_back > 0), 0) / 8 AS baseline
    FROM (SELECT *, unnest(range(9))::INTEGER AS weeks_back FROM (${store_days})) AS days
    LEFT JOIN counts
        ON counts.store_id = days.store_id AND counts.sale_date = days.sale_date - 7 * weeks_back
    GROUP BY ALL
)
SELECT *, if(row_count > baseline, 'high', 'low') AS direction
FROM compared
WHERE abs(row_count - baseline) > 4 * sqrt(greatest(baseline, 1))
