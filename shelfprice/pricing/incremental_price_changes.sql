-- The prices that differ between the stock before and after the updates.
-- uses: stock_merge_updates
WITH morning AS (
    SELECT * FROM stock_snapshot
    WHERE item IS NOT NULL AND location IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY item, location)
),
old_prices AS (
    WITH stock_snapshot AS (SELECT * FROM morning)
    SELECT item, location, recommended_price AS old_price FROM ({priced_rows})
),
new_prices AS (
    WITH stock_snapshot AS (
        SELECT row_number() OVER (ORDER BY item, location) AS row_no, * FROM stock_merge_updates
    )
    SELECT item, location, recommended_price AS new_price FROM ({priced_rows})
)
SELECT item, location,
    CASE
        WHEN old_price IS NULL THEN 'added'
        WHEN new_price IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    old_price, new_price
FROM old_prices
FULL JOIN new_prices USING (item, location)
WHERE old_price IS DISTINCT FROM new_price
