WITH cells AS (
    SELECT coalesce(nullif(upper(trim(country, ' ')), ''), 'unknown') AS country,
           strftime(local, '%a') AS day_of_week, hour(local)::INTEGER AS local_hour,
           count(*) AS events, count(DISTINCT userid) AS users
    FROM (
        SELECT userid, timezone('UTC', timecreated) + INTERVAL 7 HOUR AS local FROM learning_events
    )
    JOIN platform_users ON id = userid
    WHERE deleted = 0 AND local IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, events / sum(events) OVER (PARTITION BY country) AS share FROM cells
