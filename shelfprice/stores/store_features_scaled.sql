-- The six clustering features as z-scores.
-- uses: store_features
WITH cells AS (
    SELECT store_id, unnest([1, 2, 3, 4, 5, 6]) AS feature,
        coalesce(unnest([
            format_code, median_daily_sales, median_price, unique_items, avg_basket, loyalty_rate
        ]), 0) AS x
    FROM store_features
),
scaled AS (
    SELECT store_id, feature,
        CASE WHEN min(x) OVER w = max(x) OVER w THEN 0
            ELSE (x - avg(x) OVER w) / stddev_pop(x) OVER w END AS z
    FROM cells
    WINDOW w AS (PARTITION BY feature)
)
SELECT store_id, z[1] AS z_format_code, z[2] AS z_median_daily_sales, z[3] AS z_median_price,
    z[4] AS z_unique_items, z[5] AS z_avg_basket, z[6] AS z_loyalty_rate
FROM (
    SELECT store_id, list(CASE WHEN abs(z) < 1e-9 THEN 0 ELSE z END ORDER BY feature) AS z
    FROM scaled
    GROUP BY store_id
)
