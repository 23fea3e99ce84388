SELECT customer_id, max(sale_date) AS last_purchase_date FROM (${customer_purchases}) GROUP BY ALL
