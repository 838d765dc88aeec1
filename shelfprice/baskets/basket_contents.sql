-- The distinct items of each basket.
SELECT DISTINCT transaction_uid AS basket, tpnd AS item
FROM till_lines
WHERE transaction_uid IS NOT NULL AND tpnd IS NOT NULL AND quantity > 0
