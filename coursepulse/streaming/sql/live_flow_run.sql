WITH topic_records AS (
    SELECT topic, payload
    FROM inbound_messages
    JOIN (${routed_messages}) USING (partition_id, record_offset)
    LEFT JOIN (${webhook_token_gate}) USING (partition_id, record_offset)
    WHERE topic <> 'errors' AND (sender <> 'learning' OR verdict = 'accepted')
),
records AS (
    SELECT topic, event_s, amount, coalesce(doc ->> 'eventname', doc ->> 'type') AS eventname,
           try_cast(regexp_extract(doc ->> 'userid', ${whole_number}) AS BIGINT) AS user_id
    FROM (${topic_documents}) WHERE event_s IS NOT NULL
),
recent AS (
    FROM records WHERE topic = 'payments' OR user_id IS NOT NULL
    QUALIFY event_s > max(event_s) OVER (PARTITION BY topic) - 86400
)
SELECT topic, if(topic = 'learning', 'events_total', 'revenue') AS metric,
       make_timestamp(max(event_s) * 1000000) AS as_of,
       if(topic = 'learning', count(DISTINCT (eventname, user_id, event_s)),
          coalesce(sum(amount), 0))::BIGINT AS score
FROM recent GROUP BY topic
UNION ALL SELECT 'learning', 'alert', window_end, event_count
FROM (WITH timed AS (FROM records WHERE topic = 'learning') ${sliding_alerts})
UNION ALL SELECT 'payments', 'alert', window_end, event_count
FROM (WITH timed AS (FROM records WHERE topic = 'payments') ${sliding_alerts})
