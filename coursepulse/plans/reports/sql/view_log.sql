WITH entries AS (
    SELECT 'course' AS kind, courseid AS item_id, floor(epoch(timecreated))::BIGINT AS viewed_s
    FROM learning_events WHERE eventname = '\core\event\course_viewed'
    UNION
    SELECT 'discussion', objectid, floor(epoch(timecreated))::BIGINT
    FROM learning_events WHERE eventname = '\mod_forum\event\discussion_viewed'
)
SELECT *, item_id || ':' || viewed_s AS member,
       row_number() OVER (PARTITION BY kind ORDER BY viewed_s, member) AS seq
FROM entries WHERE item_id IS NOT NULL AND viewed_s IS NOT NULL
