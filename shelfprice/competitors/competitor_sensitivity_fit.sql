-- Own and cross elasticity per rival and division.
-- uses: sales, observations
WITH ours AS (
    SELECT tpnd AS item, region, week_start, ln(sum(quantity)) AS units,
        ln(sum(spend) / sum(quantity)) AS own
    FROM sales
    JOIN saved_clusters USING (store_id)
    GROUP BY ALL
),
theirs AS (
    SELECT competitor, item, region,
        observed_at::DATE - ((isodow(observed_at) + 4) % 7)::INTEGER AS week_start,
        ln(avg(price)) AS rival
    FROM observations
    GROUP BY ALL
),
centred AS (
    SELECT competitor, division_name, units - avg(units) OVER w AS y, own - avg(own) OVER w AS a,
        rival - avg(rival) OVER w AS b
    FROM ours
    JOIN theirs USING (item, region, week_start)
    JOIN product_catalog USING (item)
    WINDOW w AS (PARTITION BY competitor, item, region)
),
sums AS (
    SELECT competitor, division_name, count(*) AS points, sum(a * a) AS aa, sum(a * b) AS ab,
        sum(b * b) AS bb, sum(y * a) AS ya, sum(y * b) AS yb
    FROM centred
    GROUP BY ALL
)
SELECT competitor, division_name, points,
    (ya * bb - yb * ab) / (aa * bb - ab * ab) AS own_elasticity,
    (yb * aa - ya * ab) / (aa * bb - ab * ab) AS cross_elasticity
FROM sums
WHERE division_name IS NOT NULL AND points >= 10 AND aa * bb - ab * ab > 1e-6
