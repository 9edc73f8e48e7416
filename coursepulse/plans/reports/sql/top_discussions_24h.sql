SELECT d.id AS discussion_id, count(DISTINCT (e.userid, floor(epoch(timecreated)))) AS views,
       name || ' (' || views || ' views)' AS label, rank() OVER (ORDER BY views DESC) AS place
FROM learning_events e JOIN forum_discussions d ON d.id = objectid
WHERE eventname = '\mod_forum\event\discussion_viewed' AND e.userid IS NOT NULL
  AND d.id <> 0 AND name <> ''
  AND timecreated > (SELECT max(timecreated) - INTERVAL 24 HOUR FROM learning_events)
GROUP BY d.id, name
