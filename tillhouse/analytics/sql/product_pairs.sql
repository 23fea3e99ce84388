WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders, max(basket) OVER () AS checkouts
    FROM (${basket_members})
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    baskets / a.holders AS confidence_a_to_b,
    baskets / b.holders AS confidence_b_to_a,
    baskets * a.checkouts / (a.holders * b.holders) AS lift
FROM members AS a
JOIN members AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.holders, b.holders, a.checkouts
HAVING baskets >= 3
