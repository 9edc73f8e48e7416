WITH first_run AS (${delivered_facts}),
positions AS (
    SELECT topic, partition_id, max(next_offset) AS next_offset
    FROM (
        FROM stored_offsets
        UNION ALL SELECT topic, partition_id, record_offset + 1 FROM (${unread_records})
    ) GROUP BY ALL
),
second_run AS (
    WITH stored_offsets AS (FROM positions), topic_records AS (FROM later_topic_records),
         learning_events AS (FROM main.learning_events LIMIT 0),
         charge_events AS (FROM main.charge_events LIMIT 0), ${later_database}
    FROM (${delivered_facts})
),
stored AS (
    FROM (
        SELECT false AS is_final, * FROM first_run
        UNION ALL SELECT true, * FROM first_run
        UNION ALL SELECT true, * FROM second_run
    )
    QUALIFY fact = 'learning'
         OR row_number() OVER (PARTITION BY is_final, payment_id ORDER BY ${delivery_order}) = 1
)
SELECT fact, date_key, count(*) FILTER (NOT is_final) AS rows_before,
       count(*) FILTER (is_final) AS row_count, count(DISTINCT user_id) FILTER (is_final) AS users,
       coalesce(sum(amount) FILTER (is_final), 0)::BIGINT AS amount_total,
       count(category_id) FILTER (is_final) AS categorised
FROM stored GROUP BY ALL
