-- Sort order: the versions of a sale, the valid one first. Nulls sort last.
ingestion_timestamp DESC, sale_ts DESC, sale_date DESC, product_id DESC, store_id DESC,
customer_id DESC, quantity DESC, sale_amount DESC, is_return DESC, source_system DESC
