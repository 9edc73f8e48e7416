WITH views AS (${course_views}),
firsts AS (SELECT user_id, course_id, min(viewed_at) AS first_view FROM views GROUP BY ALL),
journeys AS (
    SELECT f.*, min(p.created_at) AS bought_at
    FROM firsts f LEFT JOIN (${payments}) p
        ON p.user_id = f.user_id AND p.course_id = f.course_id
        AND p.created_at BETWEEN first_view AND first_view + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT course_id, count(*) AS viewers, count(bought_at) AS buyers,
       count(*) FILTER (EXISTS (
           FROM views v
           WHERE v.user_id = j.user_id AND v.course_id = j.course_id AND viewed_at > bought_at
       )) AS returners,
       buyers / viewers AS conversion, avg(epoch(bought_at - first_view)) AS mean_wait_s
FROM journeys j GROUP BY course_id
