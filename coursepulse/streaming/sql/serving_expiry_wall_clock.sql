WITH learning AS (${learning_metrics_stream}),
payments AS (${payment_metrics_stream}),
flags AS (FROM (${live_online_flags}) LEFT JOIN platform_users ON id = user_id),
served(topic, served_table, written) AS (
    SELECT 'learning', 'rankings', count(label) FROM learning
    UNION ALL SELECT 'learning', 'totals', 2
    UNION ALL SELECT 'learning', 'online_flags', count(*) FROM flags
    UNION ALL SELECT 'learning', 'online_names', count(DISTINCT firstname || ' ' || lastname)
              FROM flags WHERE online
    UNION ALL SELECT 'learning', 'online_count', 1
    UNION ALL SELECT 'payments', 'rankings', count(label) FROM payments
    UNION ALL SELECT 'payments', 'totals', 1
)
SELECT topic, served_table, idle_hours, if(idle_hours < 24, written, 0) AS entries
FROM (SELECT *, unnest([0, 23, 24]) AS idle_hours FROM served)
