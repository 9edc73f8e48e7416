SELECT timezone('UTC', received_at)::DATE AS date_key, sender,
       CASE WHEN sender = 'learning' AND verdict IS DISTINCT FROM 'accepted' THEN 'refused'
            WHEN dead_letter THEN 'dead_letter'
            WHEN topic = 'errors' THEN 'unrouted' ELSE topic END AS fate,
       count(*) AS posts
FROM inbound_messages
JOIN (${routed_messages}) USING (partition_id, record_offset)
LEFT JOIN (${webhook_token_gate}) USING (partition_id, record_offset)
GROUP BY ALL
