SELECT payment_id, created_at AS paid_at, p.user_id, p.course_id,
       count(DISTINCT viewed_at) AS views, max(viewed_at) AS last_view_at
FROM (${paid_charges}) p LEFT JOIN (${course_views}) v
    ON v.user_id = p.user_id AND v.course_id = p.course_id
    AND viewed_at BETWEEN created_at - INTERVAL 30 MINUTE AND created_at
WHERE created_at IS NOT NULL AND p.user_id IS NOT NULL AND p.course_id IS NOT NULL
GROUP BY ALL
