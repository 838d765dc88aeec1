-- Each inventory rule tested on each stock row, and the reason of the first that fires.
-- uses: cleaned_stock
SELECT row_no, item, location, subclass, lasted_price AS price,
    doh > expected_doh * 1.5e0
        AND lower(coalesce(provision_status, '')) IN ('discontinue', 'discontinued') AS clearance,
    coalesce(incident_zoh, 0) = 1 AND avail_stock_volume > 0 AS zero_sales_risk,
    perishable_flag = 1 AND doh > shelflifedur * 0.6e0 AND shelflifedur > 0 AS perishable_overstock,
    expected_doh > 45 AND velocity_trend < -0.15e0 AS seasonal_ramp_down,
    doh < 7 AND soh_on_order_qty = 0 AND avail_stock_volume > 0 AS replenish_signal,
    CASE
        WHEN clearance THEN 'clearance'
        WHEN zero_sales_risk THEN 'zero_sales_risk'
        WHEN perishable_overstock THEN 'perishable_overstock'
        WHEN seasonal_ramp_down THEN 'seasonal_ramp_down'
        WHEN replenish_signal THEN 'replenish_signal'
        ELSE ''
    END AS reason,
    CASE
        WHEN clearance THEN 0.30e0
        WHEN zero_sales_risk THEN 0.20e0
        WHEN perishable_overstock THEN 0.15e0
        WHEN seasonal_ramp_down THEN 0.10e0
        ELSE 0
    END AS depth
FROM cleaned_stock
