-- The till lines with their store's cluster and their flags.
SELECT t.*, coalesce(c.store_cluster_id, -1) AS store_cluster_id,
    sold_at::DATE AS sale_date,
    sold_at::DATE - ((isodow(sold_at) + 4) % 7)::INTEGER AS week_start,
    coalesce(discount_amt > 0 AND NOT isnan(discount_amt), false) AS discounted,
    coalesce(cc_flag = 'cc', false) AS loyal
FROM till_lines t
LEFT JOIN saved_clusters c USING (store_id)
