WITH days AS (
    SELECT day::DATE AS date_key
    FROM generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS series(day)
),
aged AS (
    SELECT eventname, userid, age, timezone('UTC', timecreated)::DATE + age::INTEGER AS date_key
    FROM (SELECT *, unnest(range(30)) AS age FROM learning_events)
)
SELECT date_key, if(isodow(date_key) <= 5, 'Weekday', 'Weekend') AS day_type,
       count(*) FILTER (age = 0) AS events,
       count(*) FILTER (age = 0 AND eventname = '\core\event\user_loggedin') AS logins,
       count(*) FILTER (age = 0 AND eventname = '\core\event\course_viewed') AS course_views,
       count(*) FILTER (age = 0 AND eventname = '\mod_forum\event\discussion_viewed')
           AS discussion_views,
       count(DISTINCT userid) FILTER (age < 1) AS active_1d,
       count(DISTINCT userid) FILTER (age < 7) AS active_7d,
       count(DISTINCT userid) AS active_30d
FROM days LEFT JOIN aged USING (date_key) GROUP BY date_key
