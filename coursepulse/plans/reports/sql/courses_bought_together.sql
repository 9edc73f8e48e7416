WITH owned AS (
    SELECT user_id, course_id, count(*) OVER (PARTITION BY course_id) AS buyers
    FROM (${payments}) WHERE user_id IS NOT NULL AND course_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS both_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT user_id) FROM owned) / (a.buyers * b.buyers) AS lift
FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
