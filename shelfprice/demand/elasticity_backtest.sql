-- The errors of four sources of elasticities on the weeks from 2026-03-04.
-- uses: weekly_item_sales, elasticity_load
WITH weekly AS (
    SELECT * FROM weekly_item_sales WHERE tpnd IN (SELECT item FROM product_catalog)
),
means AS (
    SELECT tpnd, store_cluster_id, avg(ln(unit_price)) AS mean_x, avg(ln(units)) AS mean_y
    FROM weekly WHERE week_start < DATE '2026-03-04' GROUP BY ALL
),
earlier_lines AS (SELECT * FROM till_lines WHERE sold_at < TIMESTAMP '2026-03-04'),
fitted AS (
    WITH till_lines AS (SELECT * FROM earlier_lines)
    SELECT tpnd, store_cluster_id, elasticity_coeff AS own FROM ({pooled_elasticities})
),
predictions AS (
    SELECT tpnd, store_cluster_id, ln(unit_price) - mean_x AS x, ln(units) - mean_y AS y,
        unnest(['none', 'default', 'supplied', 'fitted']) AS source,
        unnest([0e0, -1.2e0, coalesce(elasticity_coeff, -1.2e0), own]) AS e
    FROM weekly
    JOIN means USING (tpnd, store_cluster_id)
    JOIN fitted USING (tpnd, store_cluster_id)
    LEFT JOIN elasticity_load USING (tpnd, store_cluster_id)
    WHERE week_start >= DATE '2026-03-04'
),
errors AS (
    SELECT source, store_cluster_id, count(*) AS test_rows, count(DISTINCT tpnd) AS tested_items,
        sqrt(avg(pow(y - e * x, 2))) AS rms, avg(abs(y - e * x)) AS mean_abs
    FROM predictions GROUP BY ALL
)
SELECT source, store_cluster_id, test_rows, tested_items, if(rms < 1e-9, 0e0, rms) AS rms_error,
    if(mean_abs < 1e-9, 0e0, mean_abs) AS mean_abs_error
FROM errors
