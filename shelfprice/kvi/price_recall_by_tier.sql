-- How well shoppers know and how often they compare the prices of each tier.
-- uses: kvi_scores
SELECT store_cluster_id, kvi_tier, count(*) AS responses,
    count(*) FILTER (abs(recalled_price - shelf_price) <= 0.1e0 * shelf_price) / count(*)
        AS recall_share,
    avg(compares::INTEGER) AS comparing_share
FROM (SELECT DISTINCT * FROM price_recall_survey) AS answers
JOIN kvi_scores ON answers.item = kvi_scores.item AND store_id = location
WHERE shelf_price > 0 AND NOT isnan(shelf_price)
GROUP BY ALL
