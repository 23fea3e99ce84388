SELECT DISTINCT ON (transaction_id) *
FROM gold_transactions
ORDER BY
    ingestion_timestamp DESC, sale_date DESC, product_id DESC, store_id DESC, customer_id DESC,
    quantity DESC, sale_amount DESC, is_return DESC
