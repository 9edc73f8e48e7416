WITH charges AS (
    SELECT *, doc -> '$.data.object' AS charge,
           try_cast(regexp_extract(doc ->> 'created', ${whole_number}) AS BIGINT) AS seconds
    FROM (${unread_records}) WHERE topic = 'payments' AND doc IS NOT NULL
)
SELECT partition_id, record_offset, doc ->> 'id' AS id,
       CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(seconds * 1000000) END AS created,
       coalesce(doc ->> 'type', doc ->> 'eventname') AS event_type,
       amount, charge ->> 'currency' AS currency,
       CASE (charge -> 'paid')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS paid,
       charge ->> 'order' AS order_ref, charge ->> '$.billing_details.name' AS billing_name,
       charge ->> '$.metadata.itemid' AS itemid, charge ->> '$.metadata.userid' AS userid,
       try_cast(regexp_extract(charge ->> '$.outcome.risk_score', ${whole_number}) AS BIGINT)
           AS risk_score,
       charge ->> '$.payment_method_details.card.checks.cvc_check' AS cvc_check
FROM charges
