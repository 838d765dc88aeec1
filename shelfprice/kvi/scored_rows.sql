-- Every stock row with its scaled signals, score and tier.
-- uses: stock_signals, item_cluster_signals
WITH signals AS (
    SELECT s.*, velocity_combined AS v, unique_customers AS c,
        coalesce(purchase_freq, 0) AS f, coalesce(discount_rate, 0.5e0) AS d
    FROM stock_signals s
    LEFT JOIN item_cluster_signals t ON tpnd = item AND t.store_cluster_id = s.store_cluster_id
),
scaled AS (
    SELECT *,
        coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0) AS sv,
        coalesce((c - min(c) OVER w) / nullif(max(c) OVER w - min(c) OVER w, 0), 0) AS sc,
        coalesce((f - min(f) OVER w) / nullif(max(f) OVER w - min(f) OVER w, 0), 0) AS sf,
        1 - coalesce((d - min(d) OVER w) / nullif(max(d) OVER w - min(d) OVER w, 0), 0) AS sd
    FROM signals
    WINDOW w AS (PARTITION BY store_cluster_id)
)
SELECT *,
    (0.35e0 * sv + 0.25e0 * sc + 0.20e0 * sf + 0.20e0 * sd) * 100 AS earned,
    round_even(least(greatest(earned + existing_kvi_bonus, 0), 100) * 100, 0) AS hundredths,
    hundredths / 100 AS kvi_score,
    CASE
        WHEN kvi_score <= 20 THEN 'Long-tail'
        WHEN kvi_score <= 50 THEN 'Background'
        WHEN kvi_score <= 80 THEN 'Traffic Driver'
        ELSE 'Super KVI'
    END AS kvi_tier
FROM scaled
