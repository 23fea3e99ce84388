SELECT
    customer_id,
    count(*) AS version_rows,
    count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (effective_end < effective_start) AS reversed_rows,
    count(next_start) FILTER (effective_end IS NULL OR effective_end > next_start) AS overlap_count,
    count(*) FILTER (effective_end < next_start) AS gap_count
FROM (
    SELECT *, lead(effective_start) OVER timeline AS next_start
    FROM customer_profiles_scd
    WHERE customer_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY effective_start, effective_end)
)
GROUP BY customer_id
HAVING current_rows <> 1 OR reversed_rows > 0 OR overlap_count > 0 OR gap_count > 0
