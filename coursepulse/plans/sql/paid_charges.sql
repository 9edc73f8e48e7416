-- Every delivery of a paid charge event that has an id, with its user, course and category.
WITH charges AS (
    SELECT id AS payment_id, created AS created_at, arrived_at, charge,
           charge.billing_details AS billing, charge.payment_method_details.card AS card,
           try_cast(regexp_extract(charge.metadata.userid, ${whole_number}) AS BIGINT) AS user_id,
           try_cast(regexp_extract(charge.metadata.itemid, ${whole_number}) AS BIGINT) AS enrol_id
    FROM (SELECT *, data.object AS charge FROM charge_events) WHERE id IS NOT NULL AND charge.paid
)
SELECT payment_id, timezone('UTC', created_at)::DATE AS date_key, user_id,
       e.courseid AS course_id, c.category AS category_id,
       charge.amount AS amount, charge.amount_captured AS amount_captured,
       charge.amount_refunded AS amount_refunded, charge.currency AS currency,
       billing.address.country AS billing_country, billing.email AS billing_email,
       billing.name AS billing_name, billing.phone AS billing_phone,
       card.brand AS card_brand, card.last4 AS card_last4, card.country AS card_country,
       card.funding AS card_funding, charge.receipt_url AS receipt_url, created_at,
       enrol_id, arrived_at
FROM charges
LEFT JOIN enrol_methods e ON e.id = enrol_id
LEFT JOIN courses c ON c.id = e.courseid
