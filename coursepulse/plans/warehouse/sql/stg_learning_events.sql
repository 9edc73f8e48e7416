SELECT eventname, objecttable, objectid, userid, courseid,
       timezone('UTC', timecreated) AS timecreated
FROM learning_events
