SELECT userid AS user_id, courseid AS course_id, timezone('UTC', timecreated) AS viewed_at
FROM learning_events
WHERE eventname = '\core\event\course_viewed'
  AND userid IS NOT NULL AND courseid IS NOT NULL AND timecreated IS NOT NULL
