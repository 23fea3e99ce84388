WITH facts AS (SELECT * FROM gold_transactions),
offers AS (SELECT * EXCLUDE (sale_ts, source_system) FROM (${transactions_latest}))
SELECT * EXCLUDE (action) FROM (${merged_facts})
