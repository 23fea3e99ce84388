WITH turns AS (SELECT (DATE '2024-01-01' + to_months(range::INTEGER))::DATE AS turn FROM range(13)),
standings AS (
    SELECT
        turn,
        customer_id,
        bool_or(sale_date >= turn - INTERVAL 6 MONTHS) AS is_active,
        bool_or(sale_date < turn - INTERVAL 1 MONTH) AS was_active
    FROM turns
    LEFT JOIN (${customer_purchases})
        ON sale_date >= turn - INTERVAL 7 MONTHS AND sale_date < turn
    GROUP BY ALL
)
SELECT
    turn AS as_of_date,
    count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_active AND NOT was_active) AS gained,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM standings
GROUP BY turn
