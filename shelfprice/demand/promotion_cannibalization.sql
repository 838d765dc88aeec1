-- Weekly units of an item and of the rest of its subclass, on promotion and off it.
-- uses: sales
WITH weeks AS (
    SELECT tpnd, subclass, avg(discounted::INTEGER) > 0.5 AS promoted, sum(quantity) AS units,
        sum(sum(quantity)) OVER (PARTITION BY subclass, week_start) - sum(quantity) AS other_units
    FROM sales
    JOIN product_catalog ON item = tpnd
    WHERE subclass IS NOT NULL
    GROUP BY tpnd, subclass, week_start
)
SELECT tpnd, subclass,
    count(*) FILTER (promoted) AS promo_weeks,
    count(*) FILTER (NOT promoted) AS regular_weeks,
    avg(units) FILTER (promoted) AS promo_units,
    avg(units) FILTER (NOT promoted) AS regular_units,
    avg(other_units) FILTER (promoted) AS sibling_promo_units,
    avg(other_units) FILTER (NOT promoted) AS sibling_regular_units
FROM weeks
GROUP BY tpnd, subclass
HAVING promo_weeks > 0 AND regular_weeks > 0
