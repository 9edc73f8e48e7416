WITH candidates AS (
    SELECT coalesce(lower(currency), 'unknown') AS currency, created, amount,
           date_trunc('hour', created) + to_hours(unnest(range(25))) AS as_of
    FROM (${stg_charge_events}) WHERE amount IS NOT NULL
)
SELECT currency, as_of, count(*) AS charges, sum(amount)::BIGINT AS revenue
FROM candidates WHERE created > as_of - INTERVAL 24 HOUR AND created <= as_of GROUP BY ALL
