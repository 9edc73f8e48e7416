SELECT course_id, count(DISTINCT (user_id, floor(epoch(viewed_at)))) AS views,
       fullname || ' (' || views || ' views)' AS label, rank() OVER (ORDER BY views DESC) AS place
FROM (${course_views}) JOIN courses ON id = course_id
WHERE course_id <> 0 AND format = 'topics' AND fullname <> ''
  AND epoch_us(viewed_at) > (SELECT epoch_us(max(timecreated)) - 86400000000 FROM learning_events)
GROUP BY course_id, fullname
