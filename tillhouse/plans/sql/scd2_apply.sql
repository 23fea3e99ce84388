WITH history AS (SELECT * FROM customer_profiles_scd), updates AS (${newest_profiles})
SELECT * EXCLUDE (action) FROM (${updated_history})
