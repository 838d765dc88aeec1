-- Moves between tiers when each month is scored on its own lines.
-- uses: stock_signals, clustered_lines
WITH dated AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM clustered_lines
    WHERE sold_at IS NOT NULL
),
monthly AS (
    SELECT tpnd AS item, store_cluster_id, month_start, count(transaction_uid) AS frequency,
        count(*) FILTER (discounted) / count(*) AS rate
    FROM dated
    GROUP BY ALL
),
signals AS (
    SELECT *, velocity_combined AS v, unique_customers AS c,
        coalesce(frequency, 0) AS f, coalesce(rate, 0.5e0) AS d
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT month_start) FROM dated)) AS month_start
        FROM stock_signals
    )
    LEFT JOIN monthly USING (item, store_cluster_id, month_start)
),
scaled AS (
    SELECT *,
        coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0) AS sv,
        coalesce((c - min(c) OVER w) / nullif(max(c) OVER w - min(c) OVER w, 0), 0) AS sc,
        coalesce((f - min(f) OVER w) / nullif(max(f) OVER w - min(f) OVER w, 0), 0) AS sf,
        1 - coalesce((d - min(d) OVER w) / nullif(max(d) OVER w - min(d) OVER w, 0), 0) AS sd
    FROM signals
    WINDOW w AS (PARTITION BY store_cluster_id, month_start)
),
tiers AS (
    SELECT row_no, store_cluster_id, month_start,
        (0.35e0 * sv + 0.25e0 * sc + 0.20e0 * sf + 0.20e0 * sd) * 100 AS earned,
        round_even((earned + existing_kvi_bonus) * 100, 0) / 100 AS score,
        CASE
            WHEN score <= 20 THEN 'Long-tail'
            WHEN score <= 50 THEN 'Background'
            WHEN score <= 80 THEN 'Traffic Driver'
            ELSE 'Super KVI'
        END AS to_tier
    FROM scaled
    WHERE is_first AND on_shelf
)
SELECT month_start, store_cluster_id, from_tier, to_tier, count(*) AS shelf_rows
FROM (
    SELECT *, lag(to_tier) OVER (PARTITION BY row_no ORDER BY month_start) AS from_tier FROM tiers
)
WHERE from_tier IS NOT NULL
GROUP BY ALL
