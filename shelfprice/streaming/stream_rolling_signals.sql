-- Sales signals over every four weeks from a Wednesday.
-- uses: clustered_lines
SELECT period_start, tpnd, store_cluster_id, count(*) AS line_count,
    count(transaction_uid) AS purchase_freq, avg(discounted::INTEGER) AS discount_rate,
    avg(loyal::INTEGER) AS loyalty_share
FROM (SELECT *, week_start - unnest([0, 7, 14, 21]) AS period_start FROM clustered_lines)
WHERE tpnd IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL
