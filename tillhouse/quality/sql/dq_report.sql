WITH counts AS (
    SELECT
        count(*) - count(transaction_id) AS transactions_transaction_id_not_null,
        count(*) - count(customer_id) AS transactions_customer_id_not_null,
        count(*) FILTER (sale_amount < 0) AS transactions_sale_amount_non_negative,
        count(*) FILTER (NOT is_return AND (quantity > 0) IS NOT TRUE)
            AS transactions_quantity_positive,
        count(*) FILTER (occurrence = 2) AS transactions_no_duplicate_transaction_id,
        (
            SELECT count(*)
            FROM customer_profiles_scd
            WHERE is_current AND loyalty_tier NOT IN ('Gold', 'Silver', 'Bronze')
        ) AS customer_profiles_loyalty_tier_valid
    FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id) AS occurrence
        FROM gold_transactions
    )
)
SELECT check_name, if(issue_count > 0, 'FAIL', 'PASS') AS status, issue_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE issue_count)
ORDER BY issue_count > 0, issue_count DESC, check_name
