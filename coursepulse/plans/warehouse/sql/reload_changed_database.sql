SELECT table_name, id, coalesce(a.is_listed, false) AS was_listed,
       coalesce(b.is_listed, false) AS is_listed, b.name, b.flag,
       CASE WHEN b.timemodified BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(b.timemodified * 1000000) END AS modified_at
FROM (${staged_inventory}) a
FULL JOIN (WITH ${later_database} FROM (${staged_inventory})) b USING (table_name, id)
