-- Each user's distinct logins and logouts, with the change that follows.
SELECT *, lead(changed_at) OVER history AS next_at, lead(is_logout) OVER history AS next_is_logout,
       CASE WHEN next_is_logout AND NOT is_logout
            THEN (floor(epoch(next_at)) - floor(epoch(changed_at)))::BIGINT END AS session_s
FROM (
    SELECT DISTINCT userid AS user_id, timezone('UTC', timecreated) AS changed_at,
           eventname = '\core\event\user_loggedout' AS is_logout
    FROM learning_events
    WHERE eventname IN ('\core\event\user_loggedin', '\core\event\user_loggedout')
      AND userid IS NOT NULL AND timecreated IS NOT NULL
)
WINDOW history AS (PARTITION BY user_id ORDER BY changed_at, is_logout)
