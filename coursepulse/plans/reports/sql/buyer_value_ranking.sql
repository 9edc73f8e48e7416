WITH buyers AS (
    SELECT coalesce(lower(currency), 'unknown') AS currency, user_id, count(*) AS payments,
           sum(coalesce(amount_captured, 0) - coalesce(amount_refunded, 0))::BIGINT AS net
    FROM (${payments}) WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, row_number() OVER best_first AS place,
       sum(net) OVER best_first / nullif(sum(net) OVER (PARTITION BY currency), 0)
           AS cumulative_share
FROM buyers WINDOW best_first AS (PARTITION BY currency ORDER BY net DESC, user_id)
