-- The sets of two or more items in at least 20 baskets and one basket in 50,000.
-- uses: basket_contents
WITH RECURSIVE all_baskets AS (
    SELECT count(DISTINCT basket) AS n FROM basket_contents
),
occurrences AS (
    SELECT basket, [item] AS item_set FROM basket_contents
    UNION ALL
    SELECT basket, list_append(item_set, item)
    FROM occurrences
    JOIN basket_contents USING (basket)
    WHERE item > item_set[-1]
    QUALIFY count(*) OVER (PARTITION BY item_set, item)
        >= (SELECT greatest(20, n / 50000) FROM all_baskets)
)
SELECT item_set, len(item_set)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM all_baskets) AS support
FROM occurrences
WHERE len(item_set) > 1
GROUP BY item_set
