-- Each store's subclass in order of price.
-- uses: cleaned_stock
SELECT subclass, location, count(*) AS rungs,
    list(item ORDER BY lasted_price, row_no) AS ladder_items,
    list(lasted_price ORDER BY lasted_price, row_no) AS ladder_prices
FROM cleaned_stock
WHERE subclass IS NOT NULL AND location IS NOT NULL
GROUP BY subclass, location
