-- The recommendations with the manual prices in force on 2026-04-01 laid over them.
-- uses: priced_rows
SELECT p.item, p.location, recommended_price,
    coalesce(override_price, recommended_price) AS final_price,
    CASE
        WHEN override_id IS NULL THEN 'model'
        WHEN o.location IS NULL THEN 'chain_override'
        ELSE 'store_override'
    END AS price_source,
    override_id,
    final_price < price_lower_bound OR final_price > price_upper_bound AS outside_bounds
FROM priced_rows p
LEFT JOIN (
    SELECT * FROM price_overrides
    WHERE override_price > 0 AND NOT isnan(override_price)
        AND coalesce(valid_from <= '2026-04-01', true) AND coalesce(valid_to >= '2026-04-01', true)
) o ON o.item = p.item AND coalesce(o.location, p.location) = p.location
WHERE on_shelf
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.item, p.location ORDER BY o.location IS NULL, entered_at DESC, override_id DESC
)
