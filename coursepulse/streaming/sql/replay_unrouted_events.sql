SELECT -1 - partition_id AS partition_id, record_offset,
       if(eventname = 'charge.succeeded', 'payments', 'learning') AS topic, eventname
FROM (
    SELECT partition_id, record_offset,
           lower(trim((${json_object}) ->> 'eventname', ' ')) AS eventname
    FROM topic_records WHERE topic = 'errors'
)
WHERE eventname IN (
    '\core\event\user_loggedin', '\core\event\user_loggedout', '\core\event\course_viewed',
    '\mod_forum\event\discussion_viewed', 'charge.succeeded'
)
