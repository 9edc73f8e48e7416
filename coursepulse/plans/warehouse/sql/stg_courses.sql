SELECT id, category, shortname, fullname, format, startdate, enddate, visible, timecreated,
       timemodified
FROM (SELECT id, category, shortname, fullname, format, visible, ${epoch_timestamps} FROM courses)
