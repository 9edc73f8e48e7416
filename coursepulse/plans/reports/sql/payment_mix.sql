SELECT coalesce(nullif(lower(currency), ''), 'unknown') AS currency,
       coalesce(nullif(lower(billing_country), ''), 'unknown') AS billing_country,
       coalesce(nullif(lower(card_brand), ''), 'unknown') AS card_brand,
       coalesce(nullif(lower(card_funding), ''), 'unknown') AS card_funding,
       count(*) AS payments, coalesce(sum(amount), 0)::BIGINT AS gross,
       median(amount)::DOUBLE AS median_amount,
       count(*) FILTER (amount_refunded > 0) / count(*) AS refund_rate,
       count(*) FILTER (nullif(lower(card_country), '') <> nullif(lower(p.billing_country), ''))
           AS foreign_cards
FROM (${payments}) p GROUP BY 1, 2, 3, 4
