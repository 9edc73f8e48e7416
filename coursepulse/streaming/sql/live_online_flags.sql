SELECT user_id, eventname = '\core\event\user_loggedin' AS online
FROM (${live_learning_events})
WHERE eventname IN ('\core\event\user_loggedin', '\core\event\user_loggedout')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_s DESC, online) = 1
