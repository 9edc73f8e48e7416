WITH texts AS (
    SELECT *, doc ->> 'objectid' AS objectid, doc ->> 'edulevel' AS edulevel,
           doc ->> 'contextid' AS contextid, doc ->> 'contextlevel' AS contextlevel,
           doc ->> 'contextinstanceid' AS contextinstanceid, doc ->> 'userid' AS userid,
           doc ->> 'courseid' AS courseid, doc ->> 'relateduserid' AS relateduserid,
           doc ->> 'timecreated' AS seconds
    FROM (SELECT partition_id, record_offset, doc FROM (${unread_records}) WHERE topic = 'learning')
    WHERE doc IS NOT NULL
),
numbers AS (
    SELECT partition_id, record_offset, doc,
           try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (partition_id, record_offset, doc)), ${whole_number}
           ) AS BIGINT)
    FROM texts
)
SELECT partition_id, record_offset, doc ->> 'eventname' AS eventname,
       doc ->> 'component' AS component, doc ->> 'action' AS action, doc ->> 'target' AS target,
       doc ->> 'objecttable' AS objecttable, objectid, doc ->> 'crud' AS crud, edulevel, contextid,
       contextlevel, contextinstanceid, userid, courseid, relateduserid,
       CASE WHEN (doc -> 'anonymous')::VARCHAR IN ('1', 'true') THEN true
            WHEN (doc -> 'anonymous')::VARCHAR IN ('0', 'false') THEN false END AS anonymous,
       doc ->> '$.other.username' AS username, doc ->> '$.other.sessionid' AS sessionid,
       CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(seconds * 1000000) END AS timecreated,
       doc ->> 'host' AS host, doc ->> 'extra' AS extra
FROM numbers
