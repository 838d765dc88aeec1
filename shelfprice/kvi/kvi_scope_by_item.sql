-- In how many of its clusters each item is a KVI.
-- uses: cluster_scores
SELECT item, count(*) AS clusters, count(*) FILTER (mean_score > 50) AS kvi_clusters,
    CASE kvi_clusters WHEN 0 THEN 'none' WHEN clusters THEN 'everywhere' ELSE 'local' END
        AS kvi_scope,
    first(store_cluster_id ORDER BY mean_score DESC, store_cluster_id) AS best_cluster_id,
    max(mean_score) AS best_score, min(mean_score) AS worst_score,
    sum(super_kvi_stores)::BIGINT AS super_kvi_stores
FROM cluster_scores
GROUP BY item
