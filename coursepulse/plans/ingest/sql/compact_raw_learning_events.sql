SELECT eventname, userid, courseid, objectid, timezone('UTC', timecreated) AS timecreated,
       timezone('UTC', first_arrival) AS arrived_at, copies
FROM (
    SELECT * EXCLUDE (arrived_at), min(arrived_at) AS first_arrival, count(*) AS copies
    FROM learning_events GROUP BY ALL
)
