SELECT DISTINCT ON (customer_id) customer_id, country, loyalty_tier
FROM customer_profiles_scd
WHERE is_current
ORDER BY effective_start DESC, country DESC, loyalty_tier DESC
