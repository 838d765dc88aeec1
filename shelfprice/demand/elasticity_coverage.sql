-- How many shelf rows have a supplied elasticity.
-- uses: stock_signals
SELECT store_cluster_id, division_name, count(*) AS shelf_rows, count(supplied) AS covered_rows,
    count(*) FILTER (supplied >= 0) AS non_negative_rows,
    avg(coalesce(supplied, -1.2e0)) AS mean_elasticity
FROM stock_signals
LEFT JOIN (
    SELECT tpnd AS item, store_cluster_id,
        if(isnan(elasticity_coeff), NULL, elasticity_coeff) AS supplied
    FROM elasticity_feed
    QUALIFY row_no = max(row_no) OVER (PARTITION BY tpnd, store_cluster_id)
) USING (item, store_cluster_id)
WHERE is_first AND on_shelf
GROUP BY ALL
