SELECT topic, partition_id, next_offset AS stored_offset, max(record_offset) + 1 AS end_offset,
       count(record_offset) FILTER (is_unread) AS unread,
       coalesce(sum(strlen(payload)) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
       timezone('UTC', min(received_at) FILTER (is_unread)) AS oldest_unread
FROM (
    SELECT *, next_offset IS NULL OR record_offset >= next_offset AS is_unread
    FROM topic_records FULL JOIN stored_offsets USING (topic, partition_id)
)
GROUP BY 1, 2, 3
