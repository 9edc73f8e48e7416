WITH lags AS (
    SELECT arrived_at, greatest(0, max(second) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - second) AS lag_s
    FROM (SELECT arrived_at, floor(epoch(timecreated))::BIGINT AS second FROM learning_events)
    WHERE second IS NOT NULL
)
SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS events,
       count(*) FILTER (lag_s > 0) AS out_of_order, count(*) FILTER (lag_s > 120) AS too_late,
       max(lag_s) AS max_lag_s
FROM lags GROUP BY arrival_date
