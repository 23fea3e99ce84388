WITH purchases AS (
    SELECT
        *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM (${customer_purchases})
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, sale_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS customers,
    cohort_size,
    customers / cohort_size AS retention,
    sum(coalesce(sale_amount, 0)) AS sale_amount
FROM purchases
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
