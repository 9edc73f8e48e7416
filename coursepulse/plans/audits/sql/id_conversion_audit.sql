WITH ids AS (
    SELECT received_at, ${json_object} AS doc, unnest([
        'objectid', 'edulevel', 'contextid', 'contextlevel', 'contextinstanceid', 'userid',
        'courseid', 'relateduserid'
    ]) AS json_key
    FROM inbound_messages WHERE sender = 'learning'
)
SELECT json_key,
       CASE WHEN coalesce(doc ->> json_key, '') IN ('', 'null') THEN 'blank'
            WHEN try_cast(regexp_extract(doc ->> json_key, ${whole_number}) AS BIGINT) IS NULL
            THEN 'unreadable'
            WHEN json_type(doc, '$.' || json_key) = 'VARCHAR' THEN 'converted'
            ELSE 'integer' END AS outcome,
       count(*) AS messages, max(received_at) AS last_seen
FROM ids WHERE json_exists(doc, '$.' || json_key) GROUP BY ALL
