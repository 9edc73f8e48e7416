WITH views AS (
    SELECT v.*, viewed_at - lag(viewed_at) OVER (PARTITION BY course_id ORDER BY viewed_at) AS gap
    FROM (${course_views}) v
    JOIN courses ON id = course_id AND id <> 0 AND format = 'topics' AND fullname <> ''
),
starts AS (
    SELECT course_id, max(viewed_at) AS first_view
    FROM views WHERE gap IS NULL OR gap >= INTERVAL 24 HOUR GROUP BY course_id
)
SELECT course_id, first_view, max(viewed_at) AS last_view,
       count(DISTINCT (user_id, floor(epoch(viewed_at)))) AS views
FROM views JOIN starts USING (course_id) WHERE viewed_at >= first_view GROUP BY 1, 2
HAVING epoch_us(last_view) > (SELECT epoch_us(max(timecreated)) - 86400000000 FROM learning_events)
