-- Daily revenue and margin before and after the recommended prices.
-- uses: priced_rows
SELECT store_cluster_id, kvi_tier, count(*) AS priced_rows,
    count(*) FILTER (recommended_price > current_price) AS rises,
    count(*) FILTER (recommended_price < current_price) AS cuts,
    sum(units * current_price) AS current_revenue,
    sum(new_units * recommended_price) AS projected_revenue,
    coalesce(sum(units * (current_price - unit_cost)), 0) AS current_margin,
    coalesce(sum(new_units * (recommended_price - unit_cost)), 0) AS projected_margin
FROM (
    SELECT *, CASE WHEN recommended_price = 0 THEN 0
        ELSE units * pow(recommended_price / current_price, elasticity) END AS new_units
    FROM priced_rows
    WHERE on_shelf
)
GROUP BY ALL
