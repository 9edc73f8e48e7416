WITH steps AS (
    SELECT user_id, lag(course_id) OVER path AS from_course, course_id AS to_course,
           viewed_at - lag(viewed_at) OVER path AS gap
    FROM (SELECT DISTINCT * FROM (${course_views}))
    WINDOW path AS (PARTITION BY user_id ORDER BY viewed_at, course_id)
)
SELECT from_course, to_course, count(*) AS moves, count(DISTINCT user_id) AS users,
       moves / sum(moves) OVER (PARTITION BY from_course) AS share
FROM steps WHERE from_course <> to_course AND gap <= INTERVAL 30 MINUTE GROUP BY 1, 2
