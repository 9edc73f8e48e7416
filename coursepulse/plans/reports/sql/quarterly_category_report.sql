WITH acts AS (
    SELECT created_at, category_id, user_id, false AS is_sale, 0 AS usd
    FROM (${keyed_learning_events})
    UNION ALL
    SELECT created_at, category_id, user_id, true, if(lower(currency) = 'usd', amount, 0)
    FROM (${payments})
)
SELECT strftime(created_at, '%Y-Q') || quarter(created_at) AS year_quarter,
       coalesce(k.id, -1) AS category_id, k.name AS category_name,
       count(*) FILTER (NOT is_sale) AS events,
       count(DISTINCT user_id) FILTER (NOT is_sale) AS learners,
       count(*) FILTER (is_sale) AS payments, count(DISTINCT user_id) FILTER (is_sale) AS buyers,
       coalesce(sum(usd), 0)::BIGINT AS usd_revenue
FROM acts LEFT JOIN course_categories k ON k.id = acts.category_id AND k.id <> -1
WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
