-- Slopes shrunk towards the section's, for every catalog item and cluster.
-- uses: weekly_item_sales
WITH centred AS (
    SELECT tpnd, store_cluster_id,
        ln(unit_price) - avg(ln(unit_price)) OVER pair AS x,
        ln(units) - avg(ln(units)) OVER pair AS y
    FROM weekly_item_sales
    WINDOW pair AS (PARTITION BY tpnd, store_cluster_id)
),
ids AS (
    SELECT store_cluster_id AS id FROM saved_clusters UNION SELECT -1
),
pairs AS (
    SELECT tpnd, store_cluster_id, section_name, count(x) AS weeks,
        coalesce(sum(x * y), 0) AS sxy, coalesce(sum(x * x), 0) AS sxx
    FROM (
        SELECT item AS tpnd, section_name, unnest((SELECT list(id) FROM ids)) AS store_cluster_id
        FROM product_catalog
    )
    LEFT JOIN centred USING (tpnd, store_cluster_id)
    GROUP BY ALL
)
SELECT tpnd, store_cluster_id, weeks,
    (sum(sxy) OVER w + 0.1e0 * -1.2e0) / (sum(sxx) OVER w + 0.1e0) AS section_elasticity,
    (sxy + 0.1e0 * section_elasticity) / (sxx + 0.1e0) AS elasticity_coeff
FROM pairs
WINDOW w AS (PARTITION BY section_name)
