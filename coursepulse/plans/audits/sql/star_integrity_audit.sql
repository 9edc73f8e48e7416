WITH checks AS (
    SELECT 'user' AS dimension, userid::VARCHAR AS key,
           userid IN (SELECT id FROM platform_users WHERE deleted = 0) AS found
    FROM learning_events
    UNION ALL
    SELECT 'course', courseid, courseid IN (SELECT id FROM courses WHERE format = 'topics')
    FROM learning_events WHERE courseid IS DISTINCT FROM 0
    UNION ALL
    SELECT 'discussion', objectid, objectid IN (SELECT id FROM forum_discussions)
    FROM learning_events WHERE objecttable = 'forum_discussions'
    UNION ALL
    SELECT 'date', timezone('UTC', timecreated)::DATE AS day,
           day BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
    FROM learning_events
)
SELECT dimension, count(checks.dimension) AS checked,
       count(checks.dimension) - count(key) AS null_keys,
       count(key) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM (VALUES ('user'), ('course'), ('discussion'), ('date')) AS dimensions(dimension)
LEFT JOIN checks USING (dimension) GROUP BY dimension
