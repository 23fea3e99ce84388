SELECT DISTINCT ON (customer_id) customer_id, country, registration_date, loyalty_tier
FROM customer_profiles_scd
WHERE is_current AND customer_id IS NOT NULL
ORDER BY effective_start DESC, country DESC, registration_date DESC, loyalty_tier DESC
