-- The prices for the stock after all updates and for all till lines.
-- uses: stock_merge_updates
WITH stock_snapshot AS (
    SELECT row_number() OVER (ORDER BY item, location) AS row_no, * FROM stock_merge_updates
)
SELECT * EXCLUDE (calendar_date, item_name) FROM ({price_recommendations})
