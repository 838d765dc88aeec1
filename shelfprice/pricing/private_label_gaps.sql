-- Each own-brand row against the cheapest comparable national brand.
-- uses: priced_rows
WITH packed AS (
    SELECT item, location, subclass, private_label, pack.unit AS pack_unit,
        recommended_price / pack.amount AS unit_price
    FROM priced_rows
    JOIN product_catalog USING (item)
    WHERE recommended_price > 0 AND pack.amount > 0 AND NOT isnan(pack.amount)
)
SELECT own.item, location, own.unit_price, brand.item AS brand_item,
    brand.unit_price AS brand_unit_price, 1 - own.unit_price / brand.unit_price AS gap,
    round(gap, 6) < 0.10e0 AS too_close
FROM packed own
JOIN packed brand USING (location, subclass, pack_unit)
WHERE own.private_label AND NOT brand.private_label
QUALIFY 1 = row_number() OVER (
    PARTITION BY own.item, location ORDER BY brand.unit_price, brand.item
)
