-- Frequency, discount rate and loyalty share per item and cluster.
-- uses: clustered_lines
SELECT tpnd, store_cluster_id, count(*) AS line_count, count(transaction_uid) AS purchase_freq,
    count(*) FILTER (discounted) / count(*) AS discount_rate,
    count(*) FILTER (loyal) / count(*) AS loyalty_share
FROM clustered_lines
WHERE tpnd IS NOT NULL
GROUP BY ALL
