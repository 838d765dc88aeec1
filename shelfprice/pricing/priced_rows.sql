-- The first priced row of each item and store, with all the working behind its price.
-- uses: scored_rows, inventory_decisions
WITH assessed AS (
    SELECT s.item, s.item_name, s.location, s.region, on_shelf, store_cluster_id, kvi_score,
        kvi_tier, greatest(velocity_combined, 0) AS units, s.lasted_price AS current_price,
        inventory_flag, trigger_reason, markdown_pct, i.doh, i.expected_doh,
        i.avail_stock_cost_value AS cost
    FROM scored_rows s
    JOIN inventory_decisions i USING (row_no)
    WHERE is_first
)
SELECT * FROM ({price_working})
