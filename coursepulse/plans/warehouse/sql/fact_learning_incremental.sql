WITH events AS (SELECT *, ${arrival_run} AS seen_from FROM (${keyed_learning_events})),
run_1 AS (SELECT 1 AS load_run, * FROM events WHERE seen_from = 1),
mark_1 AS (SELECT max(created_at) FROM run_1),
run_2 AS (
    SELECT * FROM run_1 WHERE (FROM mark_1) IS NOT NULL
    UNION ALL
    SELECT 2, * FROM events
    WHERE seen_from <= 2 AND ((FROM mark_1) IS NULL OR created_at > (FROM mark_1))
),
mark_2 AS (SELECT max(created_at) FROM run_2),
run_3 AS (
    SELECT * FROM run_2 WHERE (FROM mark_2) IS NOT NULL
    UNION ALL
    SELECT 3, * FROM events WHERE (FROM mark_2) IS NULL OR created_at > (FROM mark_2)
)
SELECT * EXCLUDE (arrived_at, seen_from) FROM run_3
