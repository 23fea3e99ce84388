WITH history AS (SELECT * FROM customer_profiles_scd), updates AS (${newest_profiles})
SELECT * FROM (${updated_history}) WHERE action <> 'kept'
