SELECT r.* FROM (${topic_documents}) r LEFT JOIN stored_offsets USING (topic, partition_id)
WHERE next_offset IS NULL OR record_offset >= next_offset
