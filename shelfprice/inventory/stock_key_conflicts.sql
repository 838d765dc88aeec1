-- The items listed more than once for a store.
SELECT item, location,
    sum(repeats)::BIGINT AS copies,
    min(first_row) AS kept_row_no,
    count(*) AS versions,
    min(if(isnan(lasted_price), NULL, lasted_price)) AS min_price,
    max(if(isnan(lasted_price), NULL, lasted_price)) AS max_price
FROM (
    SELECT * EXCLUDE (row_no), count(*) AS repeats, min(row_no) AS first_row
    FROM stock_snapshot
    GROUP BY ALL
)
WHERE item IS NOT NULL AND location IS NOT NULL
GROUP BY item, location
HAVING copies > 1
