WITH erased AS (${erased_accounts}),
acts AS (
    SELECT 'learning' AS source, timecreated AS time, userid AS user_id, other.username AS name,
           relateduserid IN (FROM erased)
               OR objecttable = 'user' AND objectid IN (FROM erased) AS mentions_erased,
           0 AS amount
    FROM learning_events
    UNION ALL
    SELECT 'payments', created,
           try_cast(regexp_extract(data.object.metadata.userid, ${whole_number}) AS BIGINT),
           data.object.billing_details.name, false, data.object.amount
    FROM charge_events
)
SELECT source, timezone('UTC', time)::DATE AS date_key, count(*) AS row_count,
       count(*) FILTER (id IS NOT NULL OR mentions_erased) AS changed_rows,
       count(DISTINCT user_id) FILTER (id IS NULL) AS users,
       count(name) FILTER (id IS NULL) AS named_rows,
       coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM acts LEFT JOIN erased ON id = user_id GROUP BY ALL
