-- The updates that change the inventory reason of their item and store.
-- uses: shelf_stock, rule_outcomes
WITH fresh AS (
    SELECT * FROM (SELECT DISTINCT * FROM stock_updates)
    WHERE item IS NOT NULL AND location IS NOT NULL
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY item, location ORDER BY update_id)
),
outcomes AS (
    WITH stock_snapshot AS (SELECT update_id AS row_no, * FROM fresh)
    SELECT row_no AS update_id, reason FROM ({rule_outcomes})
),
states AS (
    SELECT update_id, item, location, if(is_delete, 'absent', reason) AS reason
    FROM fresh
    JOIN outcomes USING (update_id)
    UNION ALL
    SELECT NULL, item, location, reason
    FROM rule_outcomes
    WHERE row_no IN (SELECT row_no FROM shelf_stock)
)
SELECT update_id, item, location,
    lag(state, 1, 'absent') OVER (PARTITION BY item, location ORDER BY update_id NULLS FIRST)
        AS old_reason,
    state AS new_reason
FROM (SELECT *, if(reason = '', 'ok', reason) AS state FROM states)
QUALIFY update_id IS NOT NULL AND old_reason <> new_reason
