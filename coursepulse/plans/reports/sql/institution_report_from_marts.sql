WITH acts AS (
    SELECT true AS is_event, date_key, user_id, c.id AS course_id, d.id AS discussion_id,
           CASE WHEN c.id IS NOT NULL THEN category_id END AS category_id
    FROM (${keyed_learning_events}) e
    LEFT JOIN courses c ON c.id = e.course_id AND c.format = 'topics'
    LEFT JOIN forum_discussions d ON d.id = e.discussion_id
    UNION ALL BY NAME
    SELECT false AS is_event, date_key, user_id, currency, amount FROM (${payments})
),
members AS (
    SELECT id AS user_id, coalesce(nullif(trim(institution, ' '), ''), 'unknown') AS institution
    FROM platform_users WHERE deleted = 0
)
SELECT institution, strftime(date_key, '%Y') || '-Q' || quarter(date_key) AS year_quarter,
       count(*) FILTER (is_event) AS events, count(DISTINCT user_id) FILTER (is_event) AS learners,
       count(*) FILTER (is_event AND isodow(date_key) > 5) AS weekend_events,
       count(DISTINCT course_id) AS courses, count(DISTINCT category_id) AS categories,
       count(DISTINCT discussion_id) AS discussions, count(*) FILTER (NOT is_event) AS payments,
       count(DISTINCT user_id) FILTER (NOT is_event) AS buyers,
       coalesce(sum(amount) FILTER (lower(currency) = 'usd'), 0)::BIGINT AS usd_revenue
FROM acts JOIN members USING (user_id) WHERE date_key IS NOT NULL GROUP BY ALL
