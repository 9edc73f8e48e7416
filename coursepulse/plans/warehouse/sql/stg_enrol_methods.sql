SELECT id, enrol, status, courseid, name, enrolperiod, enrolstartdate, enrolenddate, cost, currency,
       ${epoch_timestamps}
FROM enrol_methods
