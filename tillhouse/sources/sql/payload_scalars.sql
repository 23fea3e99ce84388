-- Expression: a map from the payload's top-level keys to the text of their scalar values.
-- Fractions are put in quotes first, or DuckDB would pass them through a double.
map_from_entries([
    {
        'key': name,
        'value': json_extract_string(
            regexp_replace(payload, '(\w"\s*:\s*)(-?\d+\.[-+\deE]+)', '\1"\2"', 'g'), '/' || name
        )
    }
    FOR name IN list_distinct(json_keys(${payload_object}))
    IF json_type(payload, '/' || name) NOT IN ('NULL', 'OBJECT', 'ARRAY')
])
