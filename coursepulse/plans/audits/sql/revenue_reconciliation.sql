WITH deliveries AS (
    SELECT timezone('UTC', created)::DATE AS date_key,
           coalesce(lower(data.object.currency), 'unknown') AS currency,
           coalesce(data.object.amount, 0) AS amount, coalesce(data.object.paid, false) AS paid, id
    FROM charge_events WHERE created IS NOT NULL
),
fact AS (
    SELECT date_key, coalesce(lower(currency), 'unknown') AS currency, sum(amount) AS cents
    FROM (${payments}) GROUP BY 1, 2
)
SELECT date_key, currency, sum(amount)::BIGINT AS live, sum(if(paid, 0, amount))::BIGINT AS unpaid,
       sum(if(paid AND id IS NULL, amount, 0))::BIGINT AS without_id,
       coalesce(cents, 0)::BIGINT AS booked,
       sum(if(paid AND id IS NOT NULL, amount, 0))::BIGINT - booked AS superseded
FROM deliveries LEFT JOIN fact USING (date_key, currency) GROUP BY date_key, currency, cents
