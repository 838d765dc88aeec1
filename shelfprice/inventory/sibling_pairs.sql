-- Every markdown row with each of its full-price siblings.
-- uses: rule_outcomes
SELECT m.row_no, s.row_no AS sibling_row, s.item, s.price, abs(s.price - m.price) AS distance
FROM rule_outcomes m
JOIN rule_outcomes s USING (subclass, location)
WHERE m.depth > 0
    AND s.item IS NOT NULL
    AND s.price <> 0
    AND abs(s.price - m.price) / greatest(m.price, 1) <= 0.15e0
    AND NOT EXISTS (SELECT 1 FROM rule_outcomes o WHERE o.item = s.item AND o.depth > 0)
