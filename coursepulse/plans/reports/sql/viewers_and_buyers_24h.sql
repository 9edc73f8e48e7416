WITH since AS (
    SELECT max(t) - INTERVAL 24 HOUR
    FROM (SELECT timecreated AS t FROM learning_events UNION ALL SELECT created FROM charge_events)
),
viewers AS (
    SELECT DISTINCT userid AS user_id, true AS viewed FROM learning_events
    WHERE eventname = '\core\event\course_viewed' AND timecreated > (FROM since)
),
buyers AS (
    SELECT DISTINCT true AS bought,
           try_cast(regexp_extract(data.object.metadata.userid, ${whole_number}) AS BIGINT)
               AS user_id
    FROM charge_events WHERE data.object.paid AND created > (FROM since)
)
SELECT user_id,
       CASE WHEN viewed AND bought THEN 'both' WHEN viewed THEN 'viewer_only'
            ELSE 'buyer_only' END AS audience
FROM viewers FULL JOIN buyers USING (user_id) WHERE user_id IS NOT NULL
