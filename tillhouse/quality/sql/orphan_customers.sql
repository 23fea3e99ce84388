SELECT
    customer_id,
    (customer_id IN (SELECT customer_id FROM customer_profiles_scd)) IS TRUE AS has_history,
    count(*) AS row_count,
    sum(${net_amount}) AS net_amount,
    min(sale_date) AS first_sale_date,
    max(sale_date) AS last_sale_date
FROM gold_transactions
ANTI JOIN (SELECT customer_id FROM customer_profiles_scd WHERE is_current) USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
