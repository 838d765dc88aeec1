-- The decision for each stock row, after the sibling cap.
-- uses: cleaned_stock, rule_outcomes, sibling_pairs
SELECT c.* REPLACE (raw.incident_zoh AS incident_zoh),
    CASE WHEN depth > 0 THEN 'markdown' WHEN reason <> '' THEN 'hold' ELSE 'ok' END
        AS inventory_flag,
    CASE WHEN capped THEN 0.10e0 ELSE depth END AS markdown_pct,
    CASE WHEN capped THEN reason || '|cannibal_capped' ELSE reason END AS trigger_reason
FROM cleaned_stock c
JOIN stock_snapshot raw USING (row_no)
JOIN (
    SELECT row_no, reason, depth,
        depth > 0.10e0 AND row_no IN (SELECT row_no FROM sibling_pairs) AS capped
    FROM rule_outcomes
) USING (row_no)
