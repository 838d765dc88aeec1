-- Each item's five most similar items in its subclass.
-- uses: tag_similarities
SELECT item, other AS similar_item,
    row_number() OVER (PARTITION BY item ORDER BY similarity DESC, other)::INTEGER
        AS similarity_rank,
    shared_tags, similarity
FROM tag_similarities
WHERE same_subclass
QUALIFY similarity_rank <= 5
