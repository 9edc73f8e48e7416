SELECT id, timezone('UTC', created) AS created, charge.amount, charge.amount_captured,
       charge.amount_refunded, billing.address.country AS billing_country,
       billing.email AS billing_email, billing.name AS billing_name, billing.phone AS billing_phone,
       charge.currency, charge.paid, charge.customer AS customer_id,
       meta.itemid AS metadata_itemid, meta.userid AS metadata_userid,
       meta.username AS metadata_username, meta.firstname AS metadata_firstname,
       meta.lastname AS metadata_lastname, meta.component AS metadata_component,
       meta.paymentarea AS metadata_paymentarea, card.brand AS card_brand,
       card.last4 AS card_last4, card.country AS card_country, card.funding AS card_funding,
       charge.receipt_url
FROM (
    SELECT id, created, data.object AS charge, data.object.billing_details AS billing,
           data.object.metadata AS meta, data.object.payment_method_details.card AS card
    FROM charge_events
)
