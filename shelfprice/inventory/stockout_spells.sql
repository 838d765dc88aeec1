-- The runs of empty counts, each known by the stocked counts around it.
-- uses: standing_counts
WITH empties AS (
    SELECT e.item, e.location, e.counted_on,
        arg_max(s.stock_qty, s.counted_on) FILTER (s.counted_on < e.counted_on) AS stock_before,
        min(s.counted_on) FILTER (s.counted_on > e.counted_on) AS restocked_on
    FROM standing_counts e
    LEFT JOIN standing_counts s ON s.item = e.item AND s.location = e.location AND s.stock_qty > 0
    WHERE e.stock_qty <= 0
    GROUP BY ALL
)
SELECT item, location, min(counted_on) AS first_empty, max(counted_on) AS last_empty,
    count(*) AS empty_counts, stock_before, restocked_on,
    (restocked_on - min(counted_on))::INTEGER AS days_out
FROM empties
GROUP BY item, location, stock_before, restocked_on
