WITH versions AS (
    SELECT DISTINCT ON (customer_id, sale_date) customer_id, sale_date, loyalty_tier
    FROM (SELECT DISTINCT customer_id, sale_date FROM gold_transactions)
    JOIN customer_profiles_scd USING (customer_id)
    WHERE effective_start AT TIME ZONE 'UTC' <= sale_date
        AND (effective_end IS NULL OR effective_end AT TIME ZONE 'UTC' > sale_date)
    ORDER BY effective_start DESC, loyalty_tier DESC
)
SELECT
    date_trunc('month', sale_date)::DATE AS month,
    versions.customer_id IS NOT NULL AS has_profile,
    loyalty_tier,
    count(*) AS row_count,
    sum(${net_amount}) AS net_amount
FROM gold_transactions
LEFT JOIN versions USING (customer_id, sale_date)
GROUP BY ALL
