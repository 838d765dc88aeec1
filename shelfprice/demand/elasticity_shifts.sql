-- Each item's elasticity before and since 2025-12-31.
-- uses: weekly_item_sales
WITH centred AS (
    SELECT tpnd, week_start >= '2025-12-31' AS is_recent,
        ln(unit_price) - avg(ln(unit_price)) OVER w AS x,
        ln(units) - avg(ln(units)) OVER w AS y
    FROM weekly_item_sales
    WINDOW w AS (PARTITION BY tpnd, store_cluster_id, week_start >= '2025-12-31')
),
slopes AS (
    SELECT tpnd, is_recent, count(*) AS points, sum(x * y) / sum(x * x) AS fitted,
        CASE WHEN abs(fitted) < 1e-9 THEN 0 ELSE fitted END AS slope
    FROM centred
    GROUP BY tpnd, is_recent
    HAVING sum(x * x) > 0.05e0
)
SELECT tpnd, e.points AS early_points, r.points AS recent_points,
    e.slope AS early_elasticity, r.slope AS recent_elasticity,
    CASE
        WHEN r.slope - e.slope < -0.5 THEN 'more_sensitive'
        WHEN r.slope - e.slope > 0.5 THEN 'less_sensitive'
        ELSE 'stable'
    END AS shift
FROM slopes e
JOIN slopes r USING (tpnd)
WHERE r.is_recent AND NOT e.is_recent
