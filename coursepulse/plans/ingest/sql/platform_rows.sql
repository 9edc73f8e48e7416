SELECT 'platform_users' AS table_name, * FROM platform_users
UNION ALL BY NAME SELECT 'courses' AS table_name, * FROM courses
UNION ALL BY NAME SELECT 'course_categories' AS table_name, * FROM course_categories
UNION ALL BY NAME SELECT 'enrol_methods' AS table_name, * FROM enrol_methods
UNION ALL BY NAME SELECT 'forum_discussions' AS table_name, * FROM forum_discussions
