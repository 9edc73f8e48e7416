SELECT partition_id, record_offset,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> 'token') = 'demo-hook-token' THEN 'accepted'
            ELSE 'rejected' END AS verdict,
       CASE WHEN json_type(doc, '$.eventname') = 'VARCHAR' THEN doc ->> 'eventname' END AS eventname
FROM (SELECT *, ${json_object} AS doc FROM inbound_messages WHERE sender = 'learning')
