WITH recent AS (FROM (${live_learning_events}) QUALIFY event_s > max(event_s) OVER () - 86400),
views AS (
    SELECT 'course_views' AS metric, id AS item_id, fullname AS name, user_id, event_s
    FROM recent JOIN courses ON id = courseid AND id <> 0 AND format = 'topics' AND fullname <> ''
    WHERE eventname = '\core\event\course_viewed'
    UNION ALL
    SELECT 'discussion_views', id, name, user_id, event_s
    FROM recent JOIN forum_discussions ON id = objectid AND id <> 0 AND name <> ''
    WHERE eventname = '\mod_forum\event\discussion_viewed'
)
SELECT metric, item_id, count(DISTINCT (user_id, event_s)) AS score,
       name || ' (' || score || ' views)' AS label
FROM views GROUP BY metric, item_id, name
UNION ALL
SELECT 'course_views_total', 0, count(DISTINCT (user_id, event_s)), NULL
FROM views WHERE metric = 'course_views'
UNION ALL SELECT 'events_total', 0, count(DISTINCT (eventname, user_id, event_s)), NULL FROM recent
UNION ALL SELECT 'online_users', 0, count(*), NULL FROM (${live_online_flags}) WHERE online
