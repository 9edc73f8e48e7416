SELECT 'user' AS kind, id, firstname || ' ' || lastname AS name FROM platform_users
UNION ALL SELECT 'course', id, fullname FROM courses WHERE format = 'topics'
UNION ALL SELECT 'discussion', id, name FROM forum_discussions
UNION ALL SELECT 'enrol', e.id, c.fullname
FROM enrol_methods e LEFT JOIN courses c ON c.id = e.courseid AND c.format = 'topics'
