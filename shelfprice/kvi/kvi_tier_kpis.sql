-- Volume, reach and elasticity of each tier by week and cluster.
-- uses: sales, scored_shelves, elasticity_load
WITH tiered AS (
    SELECT s.*, coalesce(kvi_tier, 'Unscored') AS kvi_tier, coalesce(elasticity_coeff, -1.2e0) AS e
    FROM sales s
    LEFT JOIN elasticity_load USING (tpnd, store_cluster_id)
    LEFT JOIN scored_shelves ON item = s.tpnd AND location = store_id
),
totals AS (
    SELECT week_start, store_cluster_id, sum(spend) AS all_revenue,
        count(DISTINCT transaction_uid) AS all_baskets
    FROM sales
    GROUP BY ALL
)
SELECT week_start, store_cluster_id, kvi_tier, sum(quantity)::BIGINT AS units,
    sum(spend) AS revenue, sum(spend) / min(all_revenue) AS revenue_share,
    count(DISTINCT transaction_uid) / nullif(min(all_baskets), 0) AS basket_reach,
    sum(quantity * e) / sum(quantity) AS mean_elasticity
FROM tiered
JOIN totals USING (week_start, store_cluster_id)
GROUP BY ALL
