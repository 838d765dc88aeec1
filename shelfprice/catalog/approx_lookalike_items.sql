-- The pairs of items with a similarity of at least 0.6.
-- uses: tag_similarities
SELECT item AS item_a, other AS item_b, similarity, same_subclass
FROM tag_similarities
WHERE item < other AND similarity >= 0.6e0
