SELECT partition_id, record_offset,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN json_type(doc, '$.original_message') = 'VARCHAR' THEN 'dead_letter'
            ELSE 'unrouted' END AS kind,
       CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> 'error' END AS error,
       CASE WHEN json_type(doc, '$.eventname') = 'VARCHAR'
            THEN doc ->> 'eventname' END AS eventname,
       payload
FROM (${unread_records}) WHERE topic = 'errors'
