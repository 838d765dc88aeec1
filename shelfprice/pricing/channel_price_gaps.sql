-- Online takings against the same store's in-store price of the week.
-- uses: sales
WITH weekly AS (
    SELECT tpnd, store_id, week_start, channel, sum(quantity) AS quantity, sum(spend) AS spend
    FROM sales
    GROUP BY ALL
)
SELECT tpnd, o.channel, count(*) AS cells, sum(o.quantity)::BIGINT AS units, sum(o.spend) AS paid,
    sum(o.quantity * s.spend / s.quantity) AS at_store_prices,
    paid / at_store_prices AS price_ratio,
    round(price_ratio, 6) NOT BETWEEN 0.95e0 AND 1.05e0 AS decoupled
FROM weekly o
JOIN weekly s USING (tpnd, store_id, week_start)
WHERE s.channel = 'store' AND o.channel <> 'store'
GROUP BY tpnd, o.channel
