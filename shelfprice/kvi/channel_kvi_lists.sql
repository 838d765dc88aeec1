-- The 300 items in the most baskets of each channel.
WITH used AS (
    SELECT DISTINCT channel, tpnd, transaction_uid FROM till_lines
    WHERE channel IS NOT NULL AND tpnd IS NOT NULL AND transaction_uid IS NOT NULL AND quantity > 0
),
leaders AS (
    SELECT channel, tpnd,
        row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, tpnd)::INTEGER AS list_rank,
        count(*) AS baskets
    FROM used
    GROUP BY channel, tpnd
    QUALIFY list_rank <= 300
)
SELECT *,
    baskets / (SELECT count(DISTINCT transaction_uid) FROM used u WHERE u.channel = l.channel)
        AS basket_reach,
    count(*) OVER (PARTITION BY tpnd) = (SELECT count(DISTINCT channel) FROM used)
        AS in_every_channel
FROM leaders l
