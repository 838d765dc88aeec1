-- The first item that each item reaches through look-alikes of its subclass.
-- uses: tag_similarities
WITH RECURSIVE reach AS (
    SELECT item, item AS reached FROM product_catalog
    UNION
    SELECT reach.item, other
    FROM reach
    JOIN tag_similarities link ON link.item = reached
    WHERE same_subclass AND similarity >= 0.6e0
)
SELECT item, min(reached) AS family_id, count(*) OVER (PARTITION BY min(reached)) AS family_size
FROM reach
GROUP BY item
