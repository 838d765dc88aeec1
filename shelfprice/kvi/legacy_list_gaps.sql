-- Where the hand-kept list and the scores without its bonus disagree.
-- uses: scored_shelves
SELECT store_cluster_id, item, count(*) AS stores,
    sum(round_even(least(earned, 100) * 100, 0)) / (100 * count(*)) AS earned_score,
    CASE WHEN earned_score > 50 THEN 'add' ELSE 'drop' END AS action
FROM scored_shelves
GROUP BY store_cluster_id, item
HAVING (earned_score > 50) <> (max(existing_kvi_bonus) > 0)
