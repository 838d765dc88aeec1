-- Every ordered pair of different items that share a tag, with its similarity.
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS tag_count
    FROM (
        SELECT DISTINCT item, subclass, lower(trim(unnest(attributes), ' ')) AS tag
        FROM product_catalog
    )
    WHERE tag <> ''
)
SELECT a.item, b.item AS other, coalesce(a.subclass = b.subclass, false) AS same_subclass,
    count(*)::INTEGER AS shared_tags,
    count(*) / (min(a.tag_count + b.tag_count) - count(*)) AS similarity
FROM tags a
JOIN tags b ON a.tag = b.tag AND a.item <> b.item
GROUP BY ALL
