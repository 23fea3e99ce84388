SELECT
    customer_id, country, registration_date, loyalty_tier,
    EXISTS (
        SELECT *
        FROM gold_transactions AS sale
        WHERE sale.customer_id = profile.customer_id AND NOT is_return AND sale_date >= '2024-07-01'
    ) AS is_active
FROM customer_profiles_scd AS profile
WHERE is_current
