-- The thousand leading items of each cluster.
-- uses: cluster_scores
SELECT store_cluster_id, item,
    row_number() OVER (PARTITION BY store_cluster_id ORDER BY mean_score DESC, stores DESC, item)
        ::INTEGER AS list_rank,
    mean_score,
    CASE
        WHEN mean_score <= 20 THEN 'Long-tail'
        WHEN mean_score <= 50 THEN 'Background'
        WHEN mean_score <= 80 THEN 'Traffic Driver'
        ELSE 'Super KVI'
    END AS kvi_tier,
    stores, super_kvi_stores
FROM cluster_scores
QUALIFY list_rank <= 1000
