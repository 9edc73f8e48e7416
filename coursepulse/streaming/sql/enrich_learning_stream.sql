SELECT eventname, e.userid, courseid, objectid, timezone('UTC', e.timecreated) AS timecreated,
       firstname || ' ' || lastname AS user_name, fullname AS course_name,
       CASE WHEN objecttable = 'forum_discussions' THEN d.name END AS discussion_title
FROM learning_events e
LEFT JOIN platform_users u ON u.id = e.userid
LEFT JOIN (FROM courses WHERE format = 'topics') c ON c.id = courseid
LEFT JOIN forum_discussions d ON d.id = objectid
