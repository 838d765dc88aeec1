-- Each recommendation with each issue that it has.
-- uses: priced_rows
SELECT * FROM (
    SELECT item, location,
        unnest([
            CASE
                WHEN recommended_price < unit_cost THEN 'below_cost'
                WHEN recommended_price < round(unit_cost * 1.20e0, 6) THEN 'below_margin_floor'
            END,
            CASE
                WHEN inventory_flag = 'markdown' AND recommended_price > current_price
                    THEN 'markdown_raised'
                WHEN inventory_flag = 'hold' AND recommended_price < current_price
                    THEN 'hold_lowered'
            END
        ]) AS issue,
        kvi_tier, current_price, recommended_price, unit_cost
    FROM priced_rows
    WHERE on_shelf
)
WHERE issue IS NOT NULL
