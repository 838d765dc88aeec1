-- The weeks whose units differ by over 15% from the mean of the four before.
-- uses: weekly_item_sales
WITH calendar AS (
    SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) AS weeks
    FROM weekly_item_sales
),
series AS (
    SELECT tpnd, store_cluster_id, week_start, coalesce(units, 0) AS units,
        sum(units) OVER w AS earlier, count(*) OVER w AS earlier_weeks
    FROM (
        SELECT *, unnest((SELECT weeks FROM calendar))::DATE AS week_start
        FROM (SELECT DISTINCT tpnd, store_cluster_id FROM weekly_item_sales)
    )
    LEFT JOIN weekly_item_sales USING (tpnd, store_cluster_id, week_start)
    WINDOW w AS (
        PARTITION BY tpnd, store_cluster_id ORDER BY week_start
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
)
SELECT tpnd, store_cluster_id, week_start, units, earlier / 4 AS baseline_units,
    CASE WHEN 4 * units > earlier THEN 'up' ELSE 'down' END AS direction
FROM series
WHERE earlier_weeks = 4 AND earlier >= 40 AND 100 * abs(4 * units - earlier) > 15 * earlier
