-- The till lines on which an item was sold for money at a known time.
-- uses: clustered_lines
SELECT *, total_net_spend_amt AS spend
FROM clustered_lines
WHERE tpnd IS NOT NULL AND sold_at IS NOT NULL AND quantity > 0
    AND total_net_spend_amt > 0 AND NOT isnan(total_net_spend_amt)
