WITH facts AS (SELECT * FROM gold_transactions), offers AS (${gold_merge_source})
SELECT * EXCLUDE (action) FROM (${merged_facts})
