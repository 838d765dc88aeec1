-- The number of siblings of each markdown, and the closest in price.
-- uses: rule_outcomes, sibling_pairs
SELECT m.row_no, m.item, m.location, m.price,
    count(DISTINCT s.item) AS sibling_count,
    first(s.item ORDER BY distance, s.price, sibling_row) AS nearest_item,
    first(s.price ORDER BY distance, s.price, sibling_row) AS nearest_price
FROM rule_outcomes m
LEFT JOIN sibling_pairs s USING (row_no)
WHERE m.depth > 0
GROUP BY ALL
