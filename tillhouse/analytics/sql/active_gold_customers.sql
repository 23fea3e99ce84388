SELECT count(customer_id) AS distinct_active_gold_customers
FROM (
    SELECT customer_id FROM customer_profiles_scd WHERE is_current AND loyalty_tier = 'Gold'
    INTERSECT
    SELECT customer_id FROM gold_transactions WHERE NOT is_return AND sale_date >= '2024-07-01'
    INTERSECT
    SELECT customer_id FROM gold_transactions WHERE NOT is_return AND sale_amount > 100
)
