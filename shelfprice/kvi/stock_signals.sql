-- The typed stock with its cluster and the signals that need no sales.
-- uses: typed_stock
SELECT s.*, coalesce(c.store_cluster_id, -1) AS store_cluster_id,
    0.6e0 * coalesce(avg_daily_sales_13wk, 0) + 0.4e0 * coalesce(avg_daily_sales_365, 0)
        AS velocity_combined,
    coalesce(unique_customer, 0) AS unique_customers,
    CASE WHEN top300_kvi IN ('Y', 'y') THEN 10e0 ELSE 0 END AS existing_kvi_bonus,
    row_no = min(row_no) OVER (PARTITION BY item, location) AS is_first,
    item IS NOT NULL AND location IS NOT NULL AS on_shelf
FROM typed_stock s
LEFT JOIN saved_clusters c ON store_id = location
