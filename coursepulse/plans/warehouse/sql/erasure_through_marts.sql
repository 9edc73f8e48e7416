WITH erased AS (${erased_accounts}),
stored AS (
    SELECT 'stg_learning_events' AS table_name, timezone('UTC', timecreated)::DATE AS date_key,
           userid AS user_id, objecttable = 'user' AND objectid IN (FROM erased) AS about_erased
    FROM learning_events
    UNION ALL
    SELECT 'stg_charge_events', timezone('UTC', created)::DATE,
           try_cast(regexp_extract(data.object.metadata.userid, ${whole_number}) AS BIGINT), false
    FROM charge_events
    UNION ALL
    SELECT 'fact_learning_events', date_key, user_id, false FROM (${keyed_learning_events})
    UNION ALL
    SELECT 'fact_payments', date_key, user_id, false FROM (${payments})
)
SELECT table_name, date_key, count(*) AS row_count,
       count(*) FILTER (id IS NOT NULL OR about_erased) AS changed_rows,
       count(DISTINCT user_id) FILTER (id IS NULL) AS users
FROM stored LEFT JOIN erased ON id = user_id GROUP BY ALL
