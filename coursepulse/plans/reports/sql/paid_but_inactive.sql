SELECT payment_id, user_id, course_id, created_at AS paid_at,
       min(timezone('UTC', timecreated)) AS first_activity_at
FROM (${payments}) LEFT JOIN learning_events
    ON userid = user_id AND courseid = course_id AND timezone('UTC', timecreated) > created_at
WHERE user_id IS NOT NULL AND course_id IS NOT NULL
  AND created_at + INTERVAL 14 DAY
      <= (SELECT timezone('UTC', max(timecreated)) FROM learning_events)
GROUP BY 1, 2, 3, 4
HAVING first_activity_at IS NULL OR first_activity_at > created_at + INTERVAL 14 DAY
