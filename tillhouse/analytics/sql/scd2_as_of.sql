SELECT DISTINCT ON (customer_id)
    customer_id, country, registration_date, loyalty_tier, effective_start,
    count(*) OVER (PARTITION BY customer_id) AS covering_rows
FROM customer_profiles_scd
WHERE customer_id IS NOT NULL
    AND effective_start <= TIMESTAMPTZ '2024-07-01 00:00:00Z'
    AND (effective_end IS NULL OR effective_end > TIMESTAMPTZ '2024-07-01 00:00:00Z')
ORDER BY effective_start DESC, country DESC, registration_date DESC, loyalty_tier DESC
