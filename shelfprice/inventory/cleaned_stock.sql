-- The stock as the inventory rules see it.
-- uses: typed_stock
SELECT *,
    coalesce((avg_daily_sales_13wk - avg_daily_sales_365) / nullif(avg_daily_sales_365, 0), 0)
        AS velocity_trend
FROM (
    SELECT * REPLACE (
        coalesce(avg_daily_sales_365, 0) AS avg_daily_sales_365,
        coalesce(avg_daily_sales_13wk, 0) AS avg_daily_sales_13wk,
        coalesce(lasted_price, 0) AS lasted_price,
        coalesce(doh, 0) AS doh,
        coalesce(expected_doh, 0) AS expected_doh,
        coalesce(avail_stock_volume, 0) AS avail_stock_volume,
        coalesce(soh_on_order_qty, 0) AS soh_on_order_qty,
        coalesce(shelflifedur, 0) AS shelflifedur,
        coalesce(forecast_next_7_days, 0) AS forecast_next_7_days,
        coalesce(regexp_full_match(perishable_flag, '\s*(1|Y|True|true)\s*'), false)::INTEGER
            AS perishable_flag
    )
    FROM typed_stock
)
