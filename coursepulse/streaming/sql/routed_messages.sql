-- The router's decisions, without the text of the messages sent.
WITH documents AS (
    SELECT *, json_exists(doc, '$.type') AND NOT json_exists(doc, '$.eventname') AS is_payment,
           if(is_payment, '$.type', '$.eventname') AS name_key,
           CASE WHEN json_type(doc, name_key) = 'VARCHAR' THEN doc ->> name_key END AS eventname,
           CASE WHEN NOT is_payment THEN doc END AS event
    FROM (SELECT *, ${json_object} AS doc FROM inbound_messages)
)
SELECT partition_id, record_offset,
       CASE WHEN eventname = 'charge.succeeded' THEN 'payments'
            WHEN eventname IN (
                '\core\event\user_loggedin', '\core\event\user_loggedout',
                '\core\event\course_viewed', '\mod_forum\event\discussion_viewed'
            ) THEN 'learning' ELSE 'errors' END AS topic,
       doc IS NULL AS dead_letter, eventname,
       try_cast(regexp_extract(event ->> 'userid', ${whole_number}) AS BIGINT) AS userid,
       try_cast(regexp_extract(event ->> 'courseid', ${whole_number}) AS BIGINT) AS courseid,
       try_cast(regexp_extract(event ->> 'objectid', ${whole_number}) AS BIGINT) AS objectid
FROM documents
