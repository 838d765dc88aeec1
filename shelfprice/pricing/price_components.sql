-- The candidates, weights and blend behind each price.
-- uses: priced_rows
SELECT item, location, kvi_tier, current_price, demand_price, economics_price, category_price,
    demand_weight, economics_weight, category_weight, blended_price,
    CASE
        WHEN blended_price < price_lower_bound THEN 'lower'
        WHEN blended_price > price_upper_bound THEN 'upper'
        ELSE 'none'
    END AS limited_by,
    recommended_price
FROM priced_rows
