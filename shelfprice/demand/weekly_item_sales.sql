-- Sales per item, cluster and week.
-- uses: sales
SELECT tpnd, store_cluster_id, week_start, count(*) AS line_count,
    count(*) FILTER (discounted) AS discounted_lines, sum(quantity)::BIGINT AS units,
    sum(spend) AS revenue, sum(spend) / sum(quantity) AS unit_price
FROM sales
GROUP BY ALL
