-- Scores rolled up the product hierarchy within each cluster.
-- uses: scored_shelves
SELECT store_cluster_id,
    (3 - grouping(division_name) - grouping(department_name) - grouping(section_name))::INTEGER
        AS depth,
    division_name, department_name, section_name,
    count(*) AS shelf_rows, count(DISTINCT item) AS distinct_items,
    count(*) FILTER (kvi_score > 50) AS kvi_rows, avg(kvi_score) AS mean_score,
    sum(greatest(velocity_combined, 0) * (kvi_score > 50)::INTEGER)
        / nullif(sum(greatest(velocity_combined, 0)), 0) AS kvi_velocity_share
FROM scored_shelves
GROUP BY store_cluster_id, ROLLUP (division_name, department_name, section_name)
