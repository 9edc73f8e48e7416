WITH RECURSIVE uses AS (
    SELECT DISTINCT nullif(data.object.payment_method_details.card.fingerprint, '') AS card,
           try_cast(regexp_extract(data.object.metadata.userid, ${whole_number}) AS BIGINT)
               AS user_id
    FROM charge_events WHERE user_id IS NOT NULL
),
spokes AS (
    SELECT user_id AS a, min(user_id) OVER (PARTITION BY card) AS b FROM uses WHERE card IS NOT NULL
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT DISTINCT user_id, user_id AS origin FROM uses
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT card) AS group_cards
    FROM members JOIN uses USING (user_id) GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_cards FROM members JOIN sizes USING (group_id)
