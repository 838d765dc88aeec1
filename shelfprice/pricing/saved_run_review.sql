-- The price moves of a run by reason, for the chain, each cluster and each store.
-- uses: price_recommendations
SELECT ['store', 'cluster', 'chain'][1 + grouping(store_cluster_id) + grouping(location)] AS scope,
    store_cluster_id, location, trigger_reason, count(*) AS priced_rows,
    count(*) FILTER (kvi_score > 50) AS kvi_rows,
    count(*) FILTER (recommended_price > current_price) AS rises,
    count(*) FILTER (recommended_price < current_price) AS cuts,
    count(*) FILTER (recommended_price = price_lower_bound) AS at_lower_bound,
    count(*) FILTER (recommended_price = price_upper_bound) AS at_upper_bound,
    min(recommended_price / current_price) AS min_ratio,
    median(recommended_price / current_price) AS median_ratio,
    max(recommended_price / current_price) AS max_ratio
FROM price_recommendations
GROUP BY trigger_reason, ROLLUP (store_cluster_id, location)
