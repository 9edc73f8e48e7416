SELECT id, auth, deleted, username, firstname, lastname, email, emailstop, phone1, phone2,
       institution, city, country, ${epoch_timestamps}
FROM platform_users
