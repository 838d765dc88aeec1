-- The working behind the price of each row of a table "assessed", which has scores and decisions.
-- uses: elasticity_load
WITH blends (kvi_tier, demand_weight, economics_weight, category_weight) AS (
    VALUES
        ('Super KVI', 0.50e0, 0.31e0, 0.19e0),
        ('Traffic Driver', 0.45e0, 0.37e0, 0.18e0),
        ('Background', 0.24e0, 0.53e0, 0.23e0),
        ('Long-tail', 0.20e0, 0.58e0, 0.22e0)
)
SELECT a.*, demand_weight, economics_weight, category_weight,
    CASE WHEN cost > 0 THEN cost END AS unit_cost,
    coalesce(elasticity_coeff, -1.2e0) AS elasticity,
    CASE inventory_flag
        WHEN 'markdown' THEN current_price * (1 - least(markdown_pct, abs(elasticity) * 0.15e0))
        WHEN 'hold' THEN current_price * 1.02e0
        ELSE current_price
    END AS demand_price,
    greatest(current_price, coalesce(unit_cost, 0) * 1.20e0) AS economics_price,
    CASE WHEN doh > expected_doh * 1.2e0 AND expected_doh > 0
        THEN current_price * 0.98e0 ELSE current_price END AS category_price,
    demand_weight * demand_price + economics_weight * economics_price
        + category_weight * category_price AS blended_price,
    1 - kvi_score / 100 AS freedom,
    printf('%.2f', current_price * (1 - freedom * 0.30e0))::DOUBLE AS price_lower_bound,
    printf('%.2f', current_price * (1 + freedom * 0.15e0))::DOUBLE AS price_upper_bound,
    printf('%.2f', least(greatest(blended_price, price_lower_bound), price_upper_bound))::DOUBLE
        AS recommended_price
FROM assessed a
JOIN blends USING (kvi_tier)
LEFT JOIN elasticity_load e ON tpnd = item AND e.store_cluster_id = a.store_cluster_id
WHERE current_price > 0
