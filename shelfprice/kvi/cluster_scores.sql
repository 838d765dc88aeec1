-- Each item's mean score over a cluster's stores.
-- uses: scored_shelves
SELECT store_cluster_id, item, sum(hundredths) / (100 * count(*)) AS mean_score,
    count(*) AS stores, count(*) FILTER (kvi_score > 80) AS super_kvi_stores
FROM scored_shelves
GROUP BY ALL
