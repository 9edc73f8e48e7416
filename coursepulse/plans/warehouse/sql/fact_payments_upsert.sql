SELECT payment_id, min(${arrival_run}) OVER (PARTITION BY payment_id) AS first_run,
       ${arrival_run} AS last_run,
       date_key, user_id, course_id, amount, amount_refunded, created_at
FROM (${paid_charges}) ${latest_delivery}
