-- The morning's scores and prices, repriced on the decisions for the updated stock.
-- uses: kvi_scores, stock_merge_updates
WITH fresh AS (
    WITH stock_snapshot AS (
        SELECT row_number() OVER (ORDER BY item, location) AS row_no, * FROM stock_merge_updates
    )
    SELECT * FROM ({inventory_decisions})
),
assessed AS (
    SELECT item, s.item_name, location, store_cluster_id, kvi_score, kvi_tier,
        s.lasted_price AS current_price, coalesce(inventory_flag, 'ok') AS inventory_flag,
        coalesce(trigger_reason, '') AS trigger_reason, markdown_pct, fresh.doh, expected_doh,
        avail_stock_cost_value AS cost
    FROM kvi_scores s
    LEFT JOIN fresh USING (item, location)
)
SELECT '2026-04-01' AS calendar_date, item, item_name, location, store_cluster_id, kvi_score,
    kvi_tier, current_price, recommended_price, price_lower_bound, price_upper_bound,
    trigger_reason, elasticity AS elasticity_coeff, inventory_flag
FROM ({price_working})
