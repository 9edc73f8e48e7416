WITH recent AS (
    SELECT event_s, amount, doc ->> '$.data.object.metadata.userid' AS buyer,
           doc ->> '$.data.object.metadata.itemid' AS item
    FROM (${topic_documents}) WHERE topic = 'payments'
    QUALIFY event_s > max(event_s) OVER () - 86400
)
SELECT 'course_purchases' AS metric, c.id AS course_id, count(DISTINCT (buyer, event_s)) AS score,
       fullname || ' (' || score || ' purchases)' AS label
FROM recent
JOIN enrol_methods e ON e.id = try_cast(regexp_extract(item, ${whole_number}) AS BIGINT)
JOIN courses c ON c.id = e.courseid AND c.id <> 0 AND format = 'topics' AND fullname <> ''
WHERE buyer <> '' GROUP BY c.id, fullname
UNION ALL SELECT 'revenue', 0, coalesce(sum(amount), 0)::BIGINT, NULL FROM recent
