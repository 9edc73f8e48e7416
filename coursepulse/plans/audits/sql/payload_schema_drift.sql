WITH entries AS (
    SELECT sender, received_at, doc, unnest(list_distinct(json_keys(doc))) AS json_key
    FROM (SELECT *, ${json_object} AS doc FROM inbound_messages)
)
SELECT sender, json_key,
       CASE json_type(doc, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS messages, timezone('UTC', min(received_at)) AS first_seen,
       timezone('UTC', max(received_at)) AS last_seen
FROM entries GROUP BY 1, 2, 3
