-- The stock after each recommendation has become the price of the row that it was made for.
-- uses: priced_rows
SELECT s.* EXCLUDE (is_first) REPLACE (coalesce(recommended_price, lasted_price) AS lasted_price)
FROM (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY item, location) AS is_first FROM stock_snapshot
) s
LEFT JOIN priced_rows p
    ON is_first AND p.item IS NOT DISTINCT FROM s.item AND p.location IS NOT DISTINCT FROM s.location
