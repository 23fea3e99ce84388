WITH sales AS (
    SELECT
        *,
        date_trunc('month', sale_date)::DATE AS month,
        if(store_id = 0, 'online', 'store') AS channel
    FROM gold_transactions
    LEFT JOIN (${current_countries}) USING (customer_id)
)
SELECT
    (3 - grouping(month) - grouping(country) - grouping(channel))::INTEGER AS level,
    month,
    country,
    channel,
    coalesce(sum(sale_amount) FILTER (is_return IS NOT TRUE), 0) AS gross_amount,
    coalesce(sum(sale_amount) FILTER (is_return), 0) AS return_amount,
    gross_amount - return_amount AS net_amount,
    count(DISTINCT customer_id) AS customers
FROM sales
GROUP BY ROLLUP (month, country, channel)
