SELECT
    *,
    sha256(concat(customer_id, '|', country, '|', registration_date, '|', loyalty_tier))
        AS record_hash
FROM (${crm_staging})
WHERE customer_id IS NOT NULL
