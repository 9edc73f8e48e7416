WITH alerts AS (
    SELECT 'Learning' AS source, * FROM (
        WITH timed AS (SELECT epoch(timecreated) AS event_s FROM learning_events) ${sliding_alerts}
    )
    UNION ALL
    SELECT 'Payment', * FROM (
        WITH timed AS (SELECT epoch(created) AS event_s FROM charge_events) ${sliding_alerts}
    )
)
SELECT source, date_trunc('hour', window_start) AS hour_start, count(*) AS alerts,
       max(event_count) AS peak_count,
       '[Sliding ' || source || ' Alert]' || chr(10)
       || string_agg(line, chr(10) ORDER BY window_start) AS message
FROM alerts GROUP BY 1, 2
