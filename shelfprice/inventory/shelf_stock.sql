-- The first typed stock row for each known item and store.
-- uses: typed_stock
SELECT * FROM typed_stock
WHERE item IS NOT NULL AND location IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY item, location)
