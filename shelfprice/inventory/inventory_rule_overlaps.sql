-- Each store's rows counted by the rules that fire on them.
-- uses: rule_outcomes, typed_stock
SELECT r.location, clearance, zero_sales_risk, perishable_overstock, seasonal_ramp_down,
    replenish_signal,
    count(*) AS stock_rows,
    count(*) FILTER (doh IS NULL OR expected_doh IS NULL) AS defaulted_rows
FROM rule_outcomes r
JOIN typed_stock USING (row_no)
GROUP BY ALL
