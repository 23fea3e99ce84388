-- A relation named facts after merging a relation named offers, with what happened to each row.
SELECT facts.*, 'kept' AS action
FROM facts
ANTI JOIN offers
    ON offers.transaction_id = facts.transaction_id
    AND offers.ingestion_timestamp > facts.ingestion_timestamp
UNION ALL
SELECT offers.*, if(facts.transaction_id IS NULL, 'inserted', 'updated')
FROM offers
LEFT JOIN facts ON offers.transaction_id = facts.transaction_id
WHERE facts.transaction_id IS NULL OR offers.ingestion_timestamp > facts.ingestion_timestamp
