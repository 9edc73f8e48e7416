SELECT 'platform_users' AS table_name, id, deleted = 0 AS is_listed, username AS name,
       deleted AS flag, timemodified
FROM platform_users
UNION ALL SELECT 'courses', id, format = 'topics', fullname, visible, timemodified FROM courses
UNION ALL SELECT 'course_categories', id, true, name, visible, timemodified FROM course_categories
UNION ALL SELECT 'enrol_methods', id, true, name, status, timemodified FROM enrol_methods
UNION ALL SELECT 'forum_discussions', id, true, name, NULL, timemodified FROM forum_discussions
