SELECT s.id, created, amount / 100 AS amount, metadata_userid AS userid, metadata_itemid AS itemid,
       e.courseid AS course_id, CASE WHEN format = 'topics' THEN fullname END AS course_name
FROM (${stg_charge_events}) s
LEFT JOIN enrol_methods e
    ON e.id = try_cast(regexp_extract(metadata_itemid, ${whole_number}) AS BIGINT)
LEFT JOIN courses c ON c.id = e.courseid
