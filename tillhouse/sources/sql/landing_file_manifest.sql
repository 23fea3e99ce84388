WITH lines AS (
    SELECT 'ECOM' AS source_system, *, false AS is_header FROM ecom_files
    UNION ALL
    SELECT 'CRM', *, line_no = min(line_no) OVER (PARTITION BY file_name) FROM crm_files
    UNION ALL
    SELECT 'ERP', *, line_no = min(line_no) OVER (PARTITION BY file_name) FROM erp_files
)
SELECT
    source_system,
    file_name,
    try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS file_date,
    max(arrived_at) AS arrived_at,
    ((max(arrived_at) AT TIME ZONE 'UTC')::DATE - file_date)::INTEGER AS days_late,
    regexp_replace(max(line) FILTER (is_header), '^\x{FEFF}', '') AS header,
    count(*) FILTER (NOT is_header AND line <> '') AS data_lines
FROM lines
GROUP BY source_system, file_name
