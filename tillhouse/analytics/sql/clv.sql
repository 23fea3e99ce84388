SELECT customer_id, country, clv_amount
FROM customer_profiles_scd
JOIN (
    SELECT customer_id, sum(if(is_return, -sale_amount, sale_amount)) AS clv_amount
    FROM gold_transactions
    GROUP BY ALL
) USING (customer_id)
WHERE is_current
ORDER BY clv_amount DESC NULLS LAST, customer_id
