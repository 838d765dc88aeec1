-- The last shelf count of each item, store and day.
SELECT * FROM stock_history
WHERE item IS NOT NULL AND location IS NOT NULL AND counted_on IS NOT NULL
QUALIFY count_id = max(count_id) OVER (PARTITION BY item, location, counted_on)
