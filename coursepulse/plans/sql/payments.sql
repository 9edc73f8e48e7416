FROM (${paid_charges})
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ${delivery_order}) = 1
