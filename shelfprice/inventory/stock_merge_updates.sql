-- The stock after all updates.
SELECT * EXCLUDE (row_no, changed_at, is_delete)
FROM (SELECT * FROM stock_snapshot UNION ALL BY NAME SELECT * FROM stock_updates)
WHERE item IS NOT NULL AND location IS NOT NULL
QUALIFY is_delete IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY item, location ORDER BY changed_at DESC NULLS LAST, update_id DESC, row_no
)
