WITH profiles AS (
    SELECT DISTINCT ON (customer_id) customer_id, registration_date, country
    FROM customer_profiles_scd
    WHERE is_current
    ORDER BY effective_start DESC, registration_date DESC, country DESC
)
SELECT
    customer_id,
    country,
    sum(${net_amount}) AS clv_amount,
    rank() OVER (ORDER BY clv_amount DESC) AS clv_rank
FROM gold_transactions
JOIN profiles USING (customer_id)
WHERE sale_date >= registration_date
GROUP BY customer_id, country
