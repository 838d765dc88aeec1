-- What shoppers paid against each rival's price at the moment of sale.
-- uses: sales, scored_shelves, price_timelines
SELECT week_start, competitor, kvi_tier, count(*) AS matched_lines, sum(spend) AS paid,
    sum(quantity * price) AS at_rival_prices,
    100 * sum(spend) / sum(quantity * price) AS price_index
FROM sales
JOIN scored_shelves ON item = tpnd AND location = store_id
JOIN price_timelines USING (item, region)
WHERE observed_at <= sold_at AND coalesce(sold_at < replaced_at, true)
GROUP BY ALL
