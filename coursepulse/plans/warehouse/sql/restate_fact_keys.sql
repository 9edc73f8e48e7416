SELECT fact, old_course_id, old_category_id, new_course_id, new_category_id,
       count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM (
    SELECT 'learning' AS fact, course_id AS old_course_id, category_id AS old_category_id,
           course_id AS new_course_id, k.id AS new_category_id, 0 AS amount
    FROM (${keyed_learning_events})
    LEFT JOIN later_courses c ON c.id = course_id
    LEFT JOIN later_course_categories k ON k.id = c.category
    UNION ALL
    SELECT 'payments', course_id, category_id, e.courseid, c.category, amount
    FROM (${payments})
    LEFT JOIN later_enrol_methods e ON e.id = enrol_id
    LEFT JOIN later_courses c ON c.id = e.courseid
)
GROUP BY ALL
