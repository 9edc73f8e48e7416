WITH sales AS (
    SELECT * REPLACE (lower(currency) AS currency), strftime(created_at, '%Y-%m') AS year_month
    FROM (${payments})
)
SELECT CASE grouping(year_month, category_id, course_id)
            WHEN 7 THEN 'currency' WHEN 3 THEN 'month' WHEN 1 THEN 'category'
            ELSE 'course' END AS grain,
       currency, year_month, category_id, course_id, count(*) AS payments,
       count(DISTINCT user_id) AS buyers, coalesce(sum(amount), 0)::BIGINT AS gross,
       coalesce(sum(amount_refunded), 0)::BIGINT AS refunded
FROM sales GROUP BY currency, ROLLUP (year_month, category_id, course_id)
