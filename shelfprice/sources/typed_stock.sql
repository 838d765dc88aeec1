-- The stock file with every figure as a double, null where it is unusable.
SELECT * REPLACE (
    if(isnan(avg_daily_sales_365), NULL, avg_daily_sales_365) AS avg_daily_sales_365,
    if(isnan(avg_daily_sales_13wk), NULL, avg_daily_sales_13wk) AS avg_daily_sales_13wk,
    if(isnan(yesterday_sales), NULL, yesterday_sales) AS yesterday_sales,
    if(isnan(unique_customer), NULL, unique_customer) AS unique_customer,
    if(isnan(lasted_price), NULL, lasted_price) AS lasted_price,
    if(isnan(avail_stock_volume), NULL, avail_stock_volume) AS avail_stock_volume,
    if(isnan(soh_on_order_qty), NULL, soh_on_order_qty) AS soh_on_order_qty,
    if(isnan(forecast_next_7_days), NULL, forecast_next_7_days) AS forecast_next_7_days,
    if(isnan(avail_stock_cost_value), NULL, avail_stock_cost_value) AS avail_stock_cost_value,
    try_cast(regexp_extract(doh, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS doh,
    try_cast(regexp_extract(expected_doh, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS expected_doh,
    try_cast(regexp_extract(shelflifedur, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS shelflifedur,
    try_cast(regexp_extract(incident_zoh, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS incident_zoh
)
FROM stock_snapshot
