SELECT * FROM (${bronze_to_silver_transactions}) WHERE source_system = 'ECOM'
