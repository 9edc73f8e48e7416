WITH facts AS (
    FROM (${delivered_facts})
    QUALIFY fact = 'learning'
         OR row_number() OVER (PARTITION BY payment_id ORDER BY ${delivery_order}) = 1
)
SELECT fact, date_key, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(category_id) AS categorised, coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM facts GROUP BY ALL
