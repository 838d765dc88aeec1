-- The score table.
-- uses: scored_rows
SELECT row_no, item, item_name, location, store_cluster_id, kvi_score, kvi_tier,
    velocity_combined, unique_customers, coalesce(doh, 999) AS doh,
    coalesce(avail_stock_volume, 0) AS avail_stock, lasted_price,
    division_name, department_name, section_name
FROM scored_rows
WHERE is_first
