SELECT payment_id, lag(payment_id) OVER purchase AS previous_id, user_id, enrol_id,
       (floor(epoch(created_at)) - floor(epoch(lag(created_at) OVER purchase)))::BIGINT AS gap_s,
       amount
FROM (${payments}) WHERE user_id IS NOT NULL AND enrol_id IS NOT NULL AND created_at IS NOT NULL
WINDOW purchase AS (PARTITION BY user_id, enrol_id ORDER BY created_at, payment_id)
QUALIFY created_at - lag(created_at) OVER purchase <= INTERVAL 600 SECOND
