-- Uncapped markdowns with siblings that are at full price in the same store.
-- uses: inventory_decisions
SELECT m.row_no, m.item, m.location, m.trigger_reason, m.markdown_pct,
    count(DISTINCT s.item) AS local_siblings
FROM inventory_decisions m
JOIN inventory_decisions s ON s.subclass = m.subclass AND s.location = m.location
WHERE m.markdown_pct > 0.10e0
    AND s.item IS NOT NULL
    AND s.lasted_price <> 0
    AND abs(s.lasted_price - m.lasted_price) / greatest(m.lasted_price, 1) <= 0.15e0
    AND NOT EXISTS (
        SELECT 1 FROM inventory_decisions o
        WHERE o.item = s.item AND o.location = s.location AND o.inventory_flag = 'markdown'
    )
GROUP BY ALL
