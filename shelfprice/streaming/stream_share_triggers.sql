-- The weeks in which an item's share of its subclass moved by a tenth or more.
-- uses: sales
WITH sold AS (
    SELECT tpnd, subclass, week_start, sum(quantity) AS units
    FROM sales
    JOIN product_catalog ON item = tpnd
    GROUP BY ALL
),
totals AS (
    SELECT subclass, week_start, sum(units) AS total FROM sold GROUP BY ALL
),
shares AS (
    SELECT tpnd, subclass, week_start, coalesce(units, 0) AS units, total
    FROM (SELECT DISTINCT tpnd, subclass FROM sold)
    JOIN totals USING (subclass)
    LEFT JOIN sold USING (tpnd, subclass, week_start)
    WHERE total >= 50
)
SELECT n.tpnd, n.week_start, n.subclass, n.total::BIGINT AS subclass_units,
    p.units / p.total AS previous_share, n.units / n.total AS unit_share
FROM shares n
JOIN shares p ON p.tpnd = n.tpnd AND p.week_start = n.week_start - 7
WHERE 10 * abs(n.units * p.total - p.units * n.total) >= n.total * p.total
