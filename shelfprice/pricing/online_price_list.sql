-- The whole-cent price within 5% of most of an item's final prices. It is the median or the end of
-- some shelf price's range, so those are all tried.
-- uses: final_prices_with_overrides
WITH shelves AS (
    SELECT item, floor(100 * final_price + 0.500001e0)::BIGINT AS s
    FROM final_prices_with_overrides WHERE s <> 0
),
items AS (
    SELECT item, count(*) AS stores, list_sort(list(s))[(count(*) + 1) // 2] AS middle
    FROM shelves GROUP BY item
),
tried AS (
    SELECT DISTINCT item, stores, middle, unnest([middle, (95 * s + 99) // 100, 105 * s // 100]) AS c
    FROM shelves JOIN items USING (item)
)
SELECT item, stores, middle / 100 AS median_price, c / 100 AS online_price,
    count(*) FILTER (100 * c BETWEEN 95 * s AND 105 * s) AS matched_stores,
    count(*) FILTER (100 * c < 95 * s) AS dearer_stores,
    count(*) FILTER (100 * c > 105 * s) AS cheaper_stores
FROM tried
JOIN shelves USING (item)
GROUP BY item, stores, middle, c
QUALIFY 1 = row_number() OVER (PARTITION BY item ORDER BY matched_stores DESC, abs(c - middle), c)
