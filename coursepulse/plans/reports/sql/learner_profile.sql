WITH events AS (
    SELECT userid AS user_id, courseid, timezone('UTC', timecreated) AS seen, seen::DATE AS day
    FROM learning_events WHERE timecreated IS NOT NULL
),
activity AS (
    SELECT user_id, count(*) AS events, count(DISTINCT day) AS active_days, max(seen) AS last_seen
    FROM events GROUP BY user_id
),
streak_days AS (
    SELECT DISTINCT user_id, day,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INTEGER AS streak
    FROM events
),
streaks AS (
    SELECT user_id, max(days) AS longest_streak
    FROM (SELECT user_id, count(*) AS days FROM streak_days GROUP BY user_id, streak) GROUP BY 1
),
favourites AS (
    SELECT user_id, courseid AS top_course_id FROM events WHERE courseid <> 0 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, courseid) = 1
),
spending AS (
    SELECT user_id, count(*) AS payments, min(created_at) AS first_paid_at
    FROM (${payments}) GROUP BY user_id
)
SELECT user_id, coalesce(events, 0) AS events, coalesce(active_days, 0) AS active_days,
       coalesce(longest_streak, 0) AS longest_streak, last_seen, top_course_id,
       coalesce(payments, 0) AS payments, first_paid_at
FROM (SELECT id AS user_id FROM platform_users WHERE deleted = 0)
LEFT JOIN activity USING (user_id)
LEFT JOIN streaks USING (user_id)
LEFT JOIN favourites USING (user_id)
LEFT JOIN spending USING (user_id)
