-- Revenue growth of pilot against control stores around 2026-01-07, per division.
-- uses: sales
WITH growths AS (
    SELECT division_name, pilot_group,
        ln(sum(spend) FILTER (sale_date >= '2026-01-07')
            / sum(spend) FILTER (sale_date < '2026-01-07')) AS growth
    FROM sales
    JOIN store_profiles USING (store_id)
    JOIN product_catalog ON item = tpnd
    GROUP BY division_name, pilot_group, store_id
),
arms AS (
    SELECT division_name, pilot_group, count(*) AS stores, avg(growth) AS mean_growth,
        var_samp(growth) / count(*) AS squared_error
    FROM growths
    WHERE growth IS NOT NULL
    GROUP BY ALL
)
SELECT division_name, p.stores AS pilot_stores, c.stores AS control_stores,
    p.mean_growth AS pilot_growth, c.mean_growth AS control_growth,
    exp(p.mean_growth - c.mean_growth) AS revenue_ratio,
    sqrt(p.squared_error + c.squared_error) AS std_error
FROM arms p
JOIN arms c USING (division_name)
WHERE p.pilot_group = 'pilot' AND c.pilot_group = 'control'
