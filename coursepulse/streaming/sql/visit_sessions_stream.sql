WITH events AS (
    SELECT userid AS user_id, timezone('UTC', timecreated) AS seen, eventname,
           seen - lag(seen) OVER (PARTITION BY userid ORDER BY seen) > INTERVAL 30 MINUTE AS opens
    FROM learning_events WHERE userid IS NOT NULL AND timecreated IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY seen) AS visit FROM events
)
SELECT user_id, min(seen) AS first_event, max(seen) AS last_event, count(*) AS events,
       count(*) FILTER (eventname = '\core\event\course_viewed') AS course_views
FROM numbered GROUP BY user_id, visit
