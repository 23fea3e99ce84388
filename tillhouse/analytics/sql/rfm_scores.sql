WITH customers AS (
    SELECT
        customer_id,
        max(sale_date) AS last_purchase_date,
        count(DISTINCT sale_date) AS purchase_days,
        sum(coalesce(sale_amount, 0)) AS spend,
        count(*) OVER () AS everyone
    FROM (${customer_purchases})
    WHERE sale_date < '2025-01-01'
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // everyone)::INTEGER AS monetary_score
FROM customers
