-- Sales in the week before and the week from each shelf price cut.
-- uses: shelf_price_periods, sales
SELECT item, location, valid_from AS cut_on, previous_price, shelf_price,
    coalesce(sum(quantity) FILTER (sale_date < valid_from), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (sale_date >= valid_from), 0)::BIGINT AS units_after,
    coalesce(sum(spend) FILTER (sale_date < valid_from), 0) AS revenue_before,
    coalesce(sum(spend) FILTER (sale_date >= valid_from), 0) AS revenue_after
FROM shelf_price_periods
LEFT JOIN sales
    ON tpnd = item AND store_id = location AND sale_date BETWEEN valid_from - 7 AND valid_from + 6
WHERE shelf_price < previous_price
GROUP BY item, location, valid_from, previous_price, shelf_price
