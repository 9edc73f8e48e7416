SELECT timezone('UTC', e.timecreated)::DATE AS date_key, userid AS user_id, courseid AS course_id,
       CASE WHEN objecttable = 'forum_discussions' THEN objectid END AS discussion_id,
       k.id AS category_id, eventname, timezone('UTC', e.timecreated) AS created_at, arrived_at
FROM learning_events e
LEFT JOIN courses c ON c.id = courseid
LEFT JOIN course_categories k ON k.id = c.category
