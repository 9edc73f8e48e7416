WITH charges AS (SELECT *, ${arrival_run} AS seen_from FROM (${paid_charges})),
run_1 AS (SELECT 1 AS load_run, * FROM charges WHERE seen_from = 1 ${latest_delivery}),
mark_1 AS (SELECT max(created_at) FROM run_1),
taken_2 AS (
    SELECT 2 AS load_run, * FROM charges
    WHERE seen_from <= 2 AND ((FROM mark_1) IS NULL OR created_at > (FROM mark_1))
    ${latest_delivery}
),
run_2 AS (FROM taken_2 UNION ALL FROM run_1 ANTI JOIN taken_2 USING (payment_id)),
mark_2 AS (SELECT max(created_at) FROM run_2),
taken_3 AS (
    SELECT 3 AS load_run, * FROM charges
    WHERE (FROM mark_2) IS NULL OR created_at > (FROM mark_2) ${latest_delivery}
),
run_3 AS (FROM taken_3 UNION ALL FROM run_2 ANTI JOIN taken_3 USING (payment_id))
SELECT payment_id, load_run, date_key, user_id, course_id, category_id, amount, created_at
FROM run_3
