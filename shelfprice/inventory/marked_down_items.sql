-- The items with a markdown in any row.
-- uses: inventory_decisions
SELECT item,
    count(*) FILTER (inventory_flag = 'markdown') AS markdown_rows,
    count(DISTINCT location) FILTER (inventory_flag = 'markdown') AS markdown_stores,
    count(DISTINCT location) AS stocked_stores,
    max(markdown_pct) AS deepest_markdown,
    array_to_string(list_sort(
        list(DISTINCT split_part(trigger_reason, '|', 1)) FILTER (inventory_flag = 'markdown')
    ), ',') AS reasons
FROM inventory_decisions
WHERE item IS NOT NULL
GROUP BY item
HAVING markdown_rows > 0
