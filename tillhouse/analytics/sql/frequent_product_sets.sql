WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, max(basket) OVER () AS checkouts FROM (${basket_members})
),
places AS (
    SELECT basket, [product_id] AS ids FROM members
    UNION ALL
    SELECT basket, list_append(ids, product_id) AS grown
    FROM places
    JOIN members USING (basket)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(3, checkouts / 10000)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, count(*) AS baskets
FROM places
WHERE len(ids) > 1
GROUP BY ALL
