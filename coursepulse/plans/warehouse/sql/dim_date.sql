WITH years AS (
    SELECT year(timezone('UTC', timecreated)) AS number FROM learning_events
    UNION SELECT year(timezone('UTC', created)) FROM charge_events
    UNION SELECT 2025
),
days AS (
    SELECT make_date(number, 1, 1) + elapsed::INT AS date_key
    FROM (SELECT number, unnest(range(366)) AS elapsed FROM years) WHERE year(date_key) = number
    UNION SELECT DATE '2026-01-01'
)
SELECT date_key, date_key::VARCHAR AS full_date, dayname(date_key) AS day_of_week,
       left(day_of_week, 3) AS day_of_week_short, left(full_date, 7) AS year_month,
       monthname(date_key) AS month, left(full_date, 4) AS year, year(date_key) AS year_number,
       if(isodow(date_key) <= 5, 'Weekday', 'Weekend') AS is_weekday_or_weekend
FROM days
