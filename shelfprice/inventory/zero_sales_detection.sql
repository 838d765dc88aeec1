-- Stock without a sale in the four weeks before 2026-04-01.
-- uses: shelf_stock, sales
SELECT item, location, avail_stock_volume, last_sale_date,
    (DATE '2026-04-01' - last_sale_date)::INTEGER AS idle_days,
    (
        SELECT count(DISTINCT store_id) FROM sales
        WHERE tpnd = item AND sale_date BETWEEN '2026-03-04' AND '2026-03-31'
    ) AS stores_selling,
    coalesce(incident_zoh = 1, false) AS flagged
FROM shelf_stock
LEFT JOIN (
    SELECT tpnd AS item, store_id AS location, max(sale_date) AS last_sale_date
    FROM sales
    WHERE sale_date < '2026-04-01'
    GROUP BY ALL
) USING (item, location)
WHERE avail_stock_volume > 0 AND coalesce(last_sale_date < '2026-03-04', true)
