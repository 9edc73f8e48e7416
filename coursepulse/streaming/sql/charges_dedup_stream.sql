SELECT id, timezone('UTC', arrived_at) AS arrived_at, timezone('UTC', created) AS created,
       data.object.amount AS amount, data.object.paid AS paid
FROM charge_events WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY arrived_at, amount DESC NULLS LAST, created NULLS FIRST, paid NULLS FIRST
) = 1
