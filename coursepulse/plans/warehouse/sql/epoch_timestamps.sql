-- The epoch columns of a platform table as timestamps.
CASE WHEN COLUMNS('^(startdate|enddate|firstaccess|lastlogin|timecreated|timemodified)$')
          BETWEEN -62135596800 AND 253402300799
     THEN make_timestamp(
         COLUMNS('^(startdate|enddate|firstaccess|lastlogin|timecreated|timemodified)$') * 1000000
     ) END
