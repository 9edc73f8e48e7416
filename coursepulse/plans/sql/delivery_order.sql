-- Which delivery of a charge event counts. Beyond the amount, any fixed order would do.
arrived_at DESC, amount DESC NULLS LAST, created_at DESC, user_id DESC, enrol_id DESC,
amount_captured DESC, amount_refunded DESC, currency DESC, billing_country DESC,
billing_email DESC, billing_name DESC, billing_phone DESC, card_brand DESC, card_last4 DESC,
card_country DESC, card_funding DESC, receipt_url DESC
