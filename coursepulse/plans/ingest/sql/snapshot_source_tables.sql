WITH copied AS (
    SELECT 'platform_users' AS table_name, id, timemodified FROM platform_users
    UNION ALL SELECT 'courses', id, timemodified FROM courses
    UNION ALL SELECT 'course_categories', id, timemodified FROM course_categories
    UNION ALL SELECT 'enrol_methods', id, timemodified FROM enrol_methods
    UNION ALL SELECT 'forum_discussions', id, timemodified FROM forum_discussions
),
widths AS (
    SELECT table_name, count(*)::INTEGER AS column_count
    FROM information_schema.columns
    WHERE column_name NOT IN ('password', 'secret') AND table_name IN (
        'platform_users', 'courses', 'course_categories', 'enrol_methods', 'forum_discussions'
    )
    GROUP BY table_name
)
SELECT table_name, count(id) AS row_count, column_count, min(id) AS min_id, max(id) AS max_id,
       max(timemodified) AS last_modified
FROM widths LEFT JOIN copied USING (table_name) GROUP BY ALL
