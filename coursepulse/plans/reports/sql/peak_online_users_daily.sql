WITH spells AS (
    SELECT changed_at AS since, least(next_at, changed_at + INTERVAL 24 HOUR) AS until
    FROM (${presence_changes}) WHERE NOT is_logout
),
steps AS (
    SELECT since AS instant, 1 AS change FROM spells
    UNION ALL SELECT until, -1 FROM spells
    UNION ALL SELECT date_trunc('day', until), 0 FROM spells
),
counter AS (SELECT DISTINCT instant, sum(change) OVER (ORDER BY instant) AS online FROM steps)
SELECT instant::DATE AS date_key, online::BIGINT AS peak_online, instant AS peak_at
FROM counter WHERE online > 0
QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY online DESC, instant) = 1
