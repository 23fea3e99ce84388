WITH deliveries AS (${raw_sales})
SELECT * FROM (${typed_sales}) WHERE transaction_id IS NOT NULL
