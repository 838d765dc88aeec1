-- Excess stock of the items whose season had ended by 2026-04-01.
-- uses: shelf_stock, sales
WITH periods AS (
    SELECT tpnd AS item, start, sum(quantity)::BIGINT AS units
    FROM (SELECT *, week_start - unnest([0, 7, 14, 21]) AS start FROM sales)
    WHERE start + 27 < DATE '2026-04-01'
    GROUP BY ALL
),
seasons AS (
    SELECT item, first(start ORDER BY units DESC, start DESC) AS peak_start,
        max(units) AS peak_units,
        coalesce(max(units) FILTER (start = '2026-03-04'), 0) AS recent_units
    FROM periods
    GROUP BY item
)
SELECT item, location, peak_start, peak_units, recent_units,
    avail_stock_volume * (1 - expected_doh / doh) AS excess_units
FROM shelf_stock
JOIN seasons USING (item)
WHERE peak_units >= 20 AND peak_units > 2 * recent_units
    AND doh > expected_doh AND expected_doh > 45 AND avail_stock_volume > 0
