SELECT DISTINCT ON (transaction_id) * FROM (${parse_pos}) ORDER BY ${newest_version_first}
