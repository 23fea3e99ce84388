SELECT *
FROM silver_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ${newest_version_first}) = 1
