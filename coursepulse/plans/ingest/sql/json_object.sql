-- The payload, if it is one JSON object.
CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END
