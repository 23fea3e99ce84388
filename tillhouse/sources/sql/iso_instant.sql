-- Expression: the column time_text as an instant, if it is a full ISO date or date-time.
CASE
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN try_cast(time_text AS TIMESTAMP) AT TIME ZONE 'UTC'
    WHEN regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
    )
        THEN try_cast(time_text AS TIMESTAMPTZ)
END
