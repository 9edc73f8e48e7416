SELECT doc ->> 'eventname' AS eventname, try_cast(doc ->> 'userid' AS BIGINT) AS user_id, event_s,
       try_cast(regexp_extract(doc ->> 'courseid', ${whole_number}) AS BIGINT) AS courseid,
       try_cast(regexp_extract(doc ->> 'objectid', ${whole_number}) AS BIGINT) AS objectid
FROM (${topic_documents})
WHERE topic = 'learning' AND event_s IS NOT NULL AND user_id IS NOT NULL
  AND json_type(doc, '$.userid') IN ('BIGINT', 'UBIGINT')
