-- The feed's last coefficient for each item and cluster.
SELECT tpnd, store_cluster_id,
    coalesce(if(isnan(elasticity_coeff), NULL, elasticity_coeff), -1.2e0) AS elasticity_coeff
FROM elasticity_feed
WHERE tpnd IS NOT NULL AND store_cluster_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY tpnd, store_cluster_id)
