-- The cost of each store's markdowns at three depths per rule.
-- uses: shelf_stock, rule_outcomes, sibling_pairs
WITH depths (reason, scenario, asked) AS (
    VALUES
        ('clearance', 'low', 0.20e0),
        ('clearance', 'standard', 0.30e0),
        ('clearance', 'high', 0.40e0),
        ('zero_sales_risk', 'low', 0.15e0),
        ('zero_sales_risk', 'standard', 0.20e0),
        ('zero_sales_risk', 'high', 0.25e0),
        ('perishable_overstock', 'low', 0.10e0),
        ('perishable_overstock', 'standard', 0.15e0),
        ('perishable_overstock', 'high', 0.20e0),
        ('seasonal_ramp_down', 'low', 0.05e0),
        ('seasonal_ramp_down', 'standard', 0.10e0),
        ('seasonal_ramp_down', 'high', 0.15e0)
),
cases AS (
    SELECT scenario, s.location, reason, asked, lasted_price * avail_stock_volume AS worth,
        asked > 0.10e0 AND row_no IN (SELECT row_no FROM sibling_pairs) AS capped
    FROM shelf_stock s
    JOIN rule_outcomes USING (row_no)
    JOIN depths USING (reason)
    WHERE lasted_price > 0 AND avail_stock_volume > 0
)
SELECT scenario, location, reason AS rule_name,
    count(*) AS markdown_rows,
    count(*) FILTER (capped) AS capped_rows,
    sum(worth) AS stock_value,
    sum(worth * CASE WHEN capped THEN 0.10e0 ELSE asked END) AS markdown_cost
FROM cases
GROUP BY ALL
