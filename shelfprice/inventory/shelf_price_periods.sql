-- The runs of counts at one shelf price.
-- uses: standing_counts
WITH runs AS (
    SELECT item, location, shelf_price, min(counted_on) AS valid_from, count(*) AS counts
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY item, location ORDER BY counted_on)
            - row_number() OVER (PARTITION BY item, location, shelf_price ORDER BY counted_on)
                AS run
        FROM standing_counts
        WHERE shelf_price > 0 AND NOT isnan(shelf_price)
    )
    GROUP BY item, location, shelf_price, run
)
SELECT item, location, valid_from, lead(valid_from) OVER pair AS valid_to, shelf_price,
    lag(shelf_price) OVER pair AS previous_price, counts
FROM runs
WINDOW pair AS (PARTITION BY item, location ORDER BY valid_from)
