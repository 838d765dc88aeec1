-- The current rival prices that lie below one of our KVI prices in the region.
-- uses: price_timelines, scored_shelves
SELECT competitor, item, region, observation_id, price AS rival_price, count(*) AS dearer_stores,
    max(lasted_price) AS highest_price
FROM price_timelines
JOIN scored_shelves USING (item, region)
WHERE replaced_at IS NULL AND kvi_score > 50 AND lasted_price > price
GROUP BY ALL
