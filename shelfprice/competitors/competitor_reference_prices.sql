-- The weighted mean of the rivals' latest prices.
-- uses: price_timelines
SELECT item, region, count(*) AS rivals,
    sum(sensitivity * price) / sum(sensitivity) AS reference_price,
    min(price) AS lowest_price, first(competitor ORDER BY price, competitor) AS cheapest_rival,
    min(observed_at)::DATE AS oldest_seen
FROM price_timelines
JOIN product_catalog USING (item)
JOIN competitor_weights USING (competitor, division_name, region)
WHERE replaced_at IS NULL AND sensitivity > 0 AND NOT isnan(sensitivity)
GROUP BY item, region
