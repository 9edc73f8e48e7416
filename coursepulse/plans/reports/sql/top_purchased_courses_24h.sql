WITH bought AS (
    SELECT c.id AS course_id, fullname,
           count(DISTINCT (metadata_userid, floor(epoch(created)))) AS purchases
    FROM (${stg_charge_events})
    JOIN enrol_methods e
        ON e.id = try_cast(regexp_extract(metadata_itemid, ${whole_number}) AS BIGINT)
    JOIN courses c ON c.id = e.courseid
    WHERE metadata_userid <> '' AND c.id <> 0 AND format = 'topics' AND fullname <> ''
      AND epoch_us(created) > (SELECT epoch_us(max(created)) - 86400000000 FROM charge_events)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY purchases DESC, fullname, course_id) AS place,
       course_id, purchases, fullname || ' (' || purchases || ' purchases)' AS label
FROM bought QUALIFY place <= 3
