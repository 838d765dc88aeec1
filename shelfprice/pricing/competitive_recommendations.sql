-- Prices blended from four factors. Within 1e-9 of a half cent, either neighbour is right.
-- uses: priced_rows, competitor_reference_prices
SELECT item, location, kvi_tier, current_price, price_lower_bound, price_upper_bound,
    reference_price IS NOT NULL AS has_rivals,
    coalesce(reference_price, current_price) AS competitive_price,
    CASE WHEN kvi_score > 50
        THEN 0.40e0 * demand_price + 0.20e0 * competitive_price + 0.25e0 * economics_price
            + 0.15e0 * category_price
        ELSE 0.20e0 * demand_price + 0.15e0 * competitive_price + 0.45e0 * economics_price
            + 0.20e0 * category_price
    END AS blended_price,
    printf('%.2f', least(greatest(blended_price, price_lower_bound), price_upper_bound))::DOUBLE
        AS recommended_price
FROM (SELECT * EXCLUDE (blended_price, recommended_price) FROM priced_rows WHERE on_shelf)
LEFT JOIN competitor_reference_prices USING (item, region)
