-- Each rival price change, with the other rivals that followed within a week.
-- uses: price_timelines
SELECT observation_id, competitor, item, region, observed_at::DATE AS moved_on, old_price,
    price AS new_price,
    (
        SELECT count(DISTINCT f.competitor) FROM price_timelines f
        WHERE f.item = m.item AND f.region = m.region AND f.competitor <> m.competitor
            AND sign(f.price - f.old_price) = sign(m.price - m.old_price)
            AND f.observed_at > m.observed_at AND f.observed_at <= m.observed_at + INTERVAL 7 DAY
    ) AS followers
FROM price_timelines m
WHERE price <> old_price
