SELECT
    month,
    total_sale_amount,
    if(base <> 0, round(100 * (total_sale_amount - base)::DOUBLE / base::DOUBLE, 2), 0)
        AS mom_growth_percent
FROM (SELECT *, lag(total_sale_amount) OVER (ORDER BY month) AS base FROM (${monthly_sales}))
ORDER BY month
