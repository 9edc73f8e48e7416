SELECT id AS course_id, shortname, fullname, format, startdate, enddate, visible
FROM (${stg_courses}) WHERE format = 'topics'
