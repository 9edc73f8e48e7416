-- Topic records with their document, its integer event time and its amount.
SELECT *,
       CASE WHEN json_type(doc, time_key) IN ('BIGINT', 'UBIGINT')
             AND try_cast(doc ->> time_key AS BIGINT) BETWEEN -62135596800 AND 253402300799
            THEN try_cast(doc ->> time_key AS BIGINT) END AS event_s,
       try_cast(regexp_extract(doc ->> '$.data.object.amount', ${whole_number}) AS BIGINT) AS amount
FROM (
    SELECT *, ${json_object} AS doc,
           if(topic = 'learning', '$.timecreated', '$.created') AS time_key
    FROM topic_records
)
