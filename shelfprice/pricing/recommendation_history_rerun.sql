-- The first day priced with the elasticity feed, and the second without it.
SELECT * FROM ({price_recommendations})
UNION ALL
SELECT * REPLACE ('2026-04-02' AS calendar_date)
FROM (
    WITH elasticity_feed AS (
        SELECT 0 AS row_no, '' AS tpnd, 0 AS store_cluster_id, 0e0 AS elasticity_coeff WHERE false
    )
    SELECT * FROM ({price_recommendations})
)
