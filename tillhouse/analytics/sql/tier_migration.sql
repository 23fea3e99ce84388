WITH entries AS (
    SELECT customer_id, effective_start, max(loyalty_tier) AS tier
    FROM customer_profiles_scd
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
stays AS (
    SELECT *
    FROM entries
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY effective_start)
    QUALIFY row_number() OVER timeline = 1 OR tier IS DISTINCT FROM lag(tier) OVER timeline
),
moves AS (
    SELECT *, lag(tier) OVER timeline AS from_tier, lag(effective_start) OVER timeline AS since
    FROM stays
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY effective_start)
    QUALIFY since IS NOT NULL
)
SELECT
    date_trunc('month', effective_start AT TIME ZONE 'UTC')::DATE AS month,
    from_tier,
    tier AS to_tier,
    count(*) AS moves,
    count(DISTINCT customer_id) AS customers,
    sum(epoch_us(effective_start) - epoch_us(since)) / count(*) / 86400000000 AS mean_stay_days
FROM moves
GROUP BY ALL
