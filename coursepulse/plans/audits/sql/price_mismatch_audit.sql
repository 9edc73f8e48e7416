WITH prices AS (
    SELECT id, currency AS list_currency,
           CASE WHEN regexp_full_match(trim(cost, ' '), '[0-9]{1,15}(\.[0-9]{1,2})?')
                THEN (trim(cost, ' ')::DECIMAL(30, 2) * 100)::BIGINT END AS list_amount
    FROM enrol_methods
)
SELECT payment_id, enrol_id, amount, list_amount,
       CASE WHEN id IS NULL THEN 'unknown_item'
            WHEN list_amount IS NULL THEN 'no_price'
            WHEN amount IS NULL THEN 'no_amount'
            WHEN (lower(currency) = lower(list_currency)) IS NOT TRUE THEN 'currency'
            WHEN amount < list_amount THEN 'underpaid'
            WHEN amount > list_amount THEN 'overpaid' END AS finding
FROM (${payments}) LEFT JOIN prices ON id = enrol_id WHERE finding IS NOT NULL
