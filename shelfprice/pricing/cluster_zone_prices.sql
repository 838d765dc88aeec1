-- One price per item and cluster within all of its stores' bounds.
-- uses: priced_rows
WITH zones AS (
    SELECT item, store_cluster_id, count(*) AS stores,
        list(recommended_price ORDER BY recommended_price)[(count(*) + 1) // 2] AS median_price,
        max(price_lower_bound) AS zone_lower_bound,
        min(price_upper_bound) AS zone_upper_bound,
        CASE WHEN zone_lower_bound <= zone_upper_bound
            THEN least(greatest(median_price, zone_lower_bound), zone_upper_bound) END AS zone_price
    FROM priced_rows
    WHERE on_shelf
    GROUP BY item, store_cluster_id
)
SELECT zones.*, sum((recommended_price <> zone_price)::INTEGER)::BIGINT AS stores_changed
FROM zones
JOIN priced_rows USING (item, store_cluster_id)
WHERE on_shelf
GROUP BY ALL
