WITH seen AS (
    SELECT DISTINCT objectid, userid AS reader, timezone('UTC', timecreated) AS viewed_at
    FROM learning_events
    WHERE eventname = '\mod_forum\event\discussion_viewed'
      AND userid IS NOT NULL AND timecreated IS NOT NULL
)
SELECT id AS discussion_id, course AS course_id, count(reader) AS views,
       count(DISTINCT reader) FILTER (reader IS DISTINCT FROM userid) AS readers,
       max(viewed_at) AS last_viewed_at,
       CASE WHEN course IS NOT NULL
            THEN views / nullif(sum(views) OVER (PARTITION BY course), 0) END AS course_share
FROM forum_discussions LEFT JOIN seen ON objectid = id GROUP BY id, course
