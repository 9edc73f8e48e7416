-- The alerting five-minute windows over the epoch seconds `event_s` of a relation `timed`.
SELECT make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 300) * 1000000) AS window_end,
       event_count, ${alert_line} AS line
FROM (
    SELECT (floor(event_s / 60)::BIGINT - back) * 60 AS start_s, count(*) AS event_count
    FROM (SELECT event_s, unnest(range(5)) AS back FROM timed WHERE event_s IS NOT NULL)
    GROUP BY start_s HAVING count(*) > 1
)
