SELECT topic, partition_id, count(*) AS records, count(*) FILTER (skipped > 0) AS gaps,
       max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets,
       coalesce(max(skipped), 0) AS longest_gap
FROM (
    SELECT *, lead(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset)
              - record_offset - 1 AS skipped
    FROM topic_records
)
GROUP BY topic, partition_id
