-- Each shelf row's prices over seven whole runs, each on the prices that the one before left.
-- uses: priced_rows, scored_shelves
WITH run_1 AS MATERIALIZED (FROM ({repriced_stock})),
run_2 AS MATERIALIZED (WITH stock_snapshot AS (FROM run_1) FROM ({repriced_stock})),
run_3 AS MATERIALIZED (WITH stock_snapshot AS (FROM run_2) FROM ({repriced_stock})),
run_4 AS MATERIALIZED (WITH stock_snapshot AS (FROM run_3) FROM ({repriced_stock})),
run_5 AS MATERIALIZED (WITH stock_snapshot AS (FROM run_4) FROM ({repriced_stock})),
run_6 AS MATERIALIZED (WITH stock_snapshot AS (FROM run_5) FROM ({repriced_stock})),
run_7 AS MATERIALIZED (WITH stock_snapshot AS (FROM run_6) FROM ({repriced_stock})),
paths AS (
    SELECT row_no, list(lasted_price ORDER BY run) AS prices
    FROM (
        SELECT 1 AS run, row_no, lasted_price FROM run_1
        UNION ALL SELECT 2, row_no, lasted_price FROM run_2
        UNION ALL SELECT 3, row_no, lasted_price FROM run_3
        UNION ALL SELECT 4, row_no, lasted_price FROM run_4
        UNION ALL SELECT 5, row_no, lasted_price FROM run_5
        UNION ALL SELECT 6, row_no, lasted_price FROM run_6
        UNION ALL SELECT 7, row_no, lasted_price FROM run_7
    )
    GROUP BY row_no
)
SELECT item, location, kvi_tier, trigger_reason, current_price, price_lower_bound,
    price_upper_bound, prices, prices[7] / current_price AS price_ratio,
    list_position([p NOT BETWEEN price_lower_bound AND price_upper_bound FOR p IN prices], true)
        AS first_run_outside
FROM priced_rows
JOIN (SELECT item, location, row_no FROM scored_shelves) USING (item, location)
JOIN paths USING (row_no)
