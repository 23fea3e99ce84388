-- Expression: the column payload if it is a JSON object, else null.
CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END
