WITH months AS (
    SELECT
        store_id,
        date_trunc('month', sale_date)::DATE AS month,
        sum(coalesce(sale_amount, 0)) AS amount
    FROM gold_transactions
    WHERE NOT is_return AND store_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.store_id,
    this.month,
    this.amount AS total_sale_amount,
    (this.amount - last_month.amount)::DOUBLE / nullif(last_month.amount, 0) * 100 AS mom_percent,
    (this.amount - last_year.amount)::DOUBLE / nullif(last_year.amount, 0) * 100 AS yoy_percent
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.store_id = this.store_id AND last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.store_id = this.store_id AND last_year.month = this.month - INTERVAL 1 YEAR
WHERE year(this.month) = 2024
