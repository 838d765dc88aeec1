-- Absent, unreadable, zero and negative figures per store and column.
WITH cells AS (
    SELECT location, column_name, text,
        try_cast(regexp_extract(text, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS figure
    FROM (SELECT location, COLUMNS(* EXCLUDE (location))::VARCHAR FROM stock_snapshot)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        avg_daily_sales_365, avg_daily_sales_13wk, unique_customer, lasted_price, doh,
        expected_doh, avail_stock_volume, soh_on_order_qty, shelflifedur, incident_zoh,
        forecast_next_7_days, avail_stock_cost_value
    ))
)
SELECT location, column_name,
    count(*) AS stock_rows,
    count(*) - count(text) AS null_values,
    count(text) - count(figure) AS unreadable_values,
    count(*) FILTER (figure = 0) AS zero_values,
    count(*) FILTER (figure < 0) AS negative_values,
    min(figure) AS min_value,
    max(figure) AS max_value
FROM cells
GROUP BY ALL
