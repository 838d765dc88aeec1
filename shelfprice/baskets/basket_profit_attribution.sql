-- Each KVI's own margin and its share of the rest of its baskets' margin.
-- uses: sales, scored_shelves
WITH margins AS (
    SELECT transaction_uid, tpnd, kvi_score > 50 AS is_kvi,
        sum(spend - quantity * avail_stock_cost_value) AS margin
    FROM sales
    JOIN scored_shelves ON item = tpnd AND location = store_id
    WHERE transaction_uid IS NOT NULL AND avail_stock_cost_value > 0
    GROUP BY ALL
),
shares AS (
    SELECT *,
        coalesce(sum(margin) FILTER (NOT is_kvi) OVER w, 0)
            / count(*) FILTER (is_kvi) OVER w AS part
    FROM margins
    WINDOW w AS (PARTITION BY transaction_uid)
)
SELECT tpnd, count(*) AS baskets,
    CASE WHEN abs(sum(margin)) < 1e-6 THEN 0 ELSE sum(margin) END AS own_margin,
    CASE WHEN abs(sum(part)) < 1e-6 THEN 0 ELSE sum(part) END AS attributed_margin,
    own_margin < 0 AS loss_leader
FROM shares
WHERE is_kvi
GROUP BY tpnd
