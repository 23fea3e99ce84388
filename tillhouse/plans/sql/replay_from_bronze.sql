SELECT * EXCLUDE (sale_ts, source_system)
FROM (${bronze_to_silver_transactions})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ${newest_version_first}) = 1
