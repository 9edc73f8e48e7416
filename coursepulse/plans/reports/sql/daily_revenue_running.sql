WITH sales AS (
    SELECT coalesce(lower(currency), 'unknown') AS currency, date_key AS day,
           coalesce(amount_captured, 0) - coalesce(amount_refunded, 0) AS cents
    FROM (${payments}) WHERE created_at IS NOT NULL
),
days AS (
    SELECT currency,
           unnest(generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE
               AS date_key
    FROM (SELECT DISTINCT currency FROM sales)
)
SELECT currency, date_key, count(*) FILTER (day = date_key) AS payments,
       sum(if(day = date_key, cents, 0))::BIGINT AS net,
       sum(if(day BETWEEN date_trunc('quarter', date_key) AND date_key, cents, 0))::BIGINT
           AS quarter_to_date,
       sum(if(day BETWEEN date_key - 6 AND date_key, cents, 0)) / 7 AS average_7d
FROM days JOIN sales USING (currency) GROUP BY currency, date_key
