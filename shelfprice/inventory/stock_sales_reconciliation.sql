-- How each store's stocked and sold items match up.
WITH stocked AS (
    SELECT DISTINCT item, location AS store_id, true AS in_stock FROM stock_snapshot
),
sold AS (
    SELECT tpnd AS item, store_id, count(*) AS lines FROM till_lines GROUP BY ALL
)
SELECT store_id,
    count(*) FILTER (in_stock AND lines > 0) AS stocked_and_sold,
    count(*) FILTER (lines IS NULL) AS stocked_only,
    count(*) FILTER (in_stock IS NULL) AS sold_only,
    coalesce(sum(lines) FILTER (in_stock IS NULL), 0)::BIGINT AS unmatched_lines,
    bool_or(store_id IN (SELECT store_id FROM saved_clusters)) AS has_cluster
FROM stocked
FULL JOIN sold USING (item, store_id)
WHERE item IS NOT NULL AND store_id IS NOT NULL
GROUP BY store_id
