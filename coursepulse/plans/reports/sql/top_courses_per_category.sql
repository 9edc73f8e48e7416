WITH audiences AS (
    SELECT strftime(viewed_at, '%Y-Q') || quarter(viewed_at) AS year_quarter, k.id AS category_id,
           course_id, fullname AS course_name, count(DISTINCT user_id) AS learners,
           count(DISTINCT (user_id, floor(epoch(viewed_at)))) AS views
    FROM (${course_views})
    JOIN courses c ON c.id = course_id AND format = 'topics'
    JOIN course_categories k ON k.id = c.category
    GROUP BY ALL
)
SELECT year_quarter, category_id,
       row_number() OVER (
           PARTITION BY year_quarter, category_id ORDER BY learners DESC, views DESC, course_id
       ) AS place,
       course_id, course_name, learners, views
FROM audiences QUALIFY place <= 3
