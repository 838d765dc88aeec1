-- The slope of log units on log price per item and cluster.
-- uses: weekly_item_sales
SELECT tpnd, store_cluster_id, weeks,
    CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS elasticity_coeff
FROM (
    SELECT tpnd, store_cluster_id, count(*) AS weeks, regr_slope(ln(units), ln(unit_price)) AS slope
    FROM weekly_item_sales
    GROUP BY tpnd, store_cluster_id
    HAVING weeks >= 8 AND round(max(unit_price) / min(unit_price), 6) > 1.01e0
)
