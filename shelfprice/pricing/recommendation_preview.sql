-- The first ten recommendations in stock file order.
-- uses: price_recommendations, kvi_scores
SELECT p.*
FROM price_recommendations p
JOIN kvi_scores s
    ON p.item IS NOT DISTINCT FROM s.item AND p.location IS NOT DISTINCT FROM s.location
ORDER BY row_no
LIMIT 10
