-- Every learning event and every delivery of a paid charge that a daily load finds.
WITH learning AS (
    SELECT date_key, user_id, category_id FROM (${keyed_learning_events})
    UNION ALL
    SELECT e.timecreated::DATE, userid, k.id
    FROM (${land_learning_events}) e
    LEFT JOIN courses c ON c.id = courseid
    LEFT JOIN course_categories k ON k.id = c.category
),
charges AS (
    FROM (${paid_charges})
    UNION ALL BY NAME
    SELECT l.id AS payment_id, created AS created_at, created::DATE AS date_key, amount,
           received_at AS arrived_at, e.id AS enrol_id, c.category AS category_id,
           try_cast(regexp_extract(userid, ${whole_number}) AS BIGINT) AS user_id
    FROM (${land_charge_events}) l
    JOIN (FROM topic_records WHERE topic = 'payments') USING (partition_id, record_offset)
    LEFT JOIN enrol_methods e ON e.id = try_cast(regexp_extract(itemid, ${whole_number}) AS BIGINT)
    LEFT JOIN courses c ON c.id = e.courseid
    WHERE paid AND l.id IS NOT NULL
)
SELECT 'learning' AS fact, * FROM learning
UNION ALL BY NAME SELECT 'payments' AS fact, * FROM charges
