SELECT strftime(timezone('UTC', timecreated), '%Y-%m-%d-%H') AS hour_key, courseid AS course_id,
       count(*) AS views
FROM learning_events
WHERE eventname = '\core\event\course_viewed' AND courseid IS NOT NULL AND timecreated IS NOT NULL
GROUP BY ALL
