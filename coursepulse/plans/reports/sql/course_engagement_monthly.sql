WITH events AS (
    SELECT courseid AS course_id, userid, eventname,
           date_trunc('month', timezone('UTC', timecreated)) AS month,
           min(month) OVER (PARTITION BY courseid, userid) AS first_month
    FROM learning_events WHERE timecreated IS NOT NULL
),
months AS (
    SELECT course_id, month,
           count(*) FILTER (eventname = '\core\event\course_viewed') AS course_views,
           count(*) FILTER (eventname = '\mod_forum\event\discussion_viewed') AS discussion_views,
           count(DISTINCT userid) AS learners,
           count(DISTINCT userid) FILTER (month = first_month) AS new_learners
    FROM events GROUP BY ALL
)
SELECT m.course_id, strftime(m.month, '%Y-%m') AS year_month, k.name AS category_name,
       m.course_views, m.discussion_views, m.learners, m.new_learners,
       m.learners - coalesce(before.learners, 0) AS learner_change
FROM months m
JOIN courses c ON c.id = m.course_id AND c.format = 'topics'
LEFT JOIN course_categories k ON k.id = c.category
LEFT JOIN months before
    ON before.course_id = m.course_id AND before.month + INTERVAL 1 MONTH = m.month
