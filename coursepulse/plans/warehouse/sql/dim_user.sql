SELECT id AS user_id, username, firstname, lastname, email, phone1, institution, city, country,
       firstaccess, lastlogin, timecreated, timemodified, lastlogin::DATE AS lastlogin_date
FROM (${stg_users}) WHERE deleted = 0
