-- Spend, size and loyalty per basket for each store.
SELECT store_id, count(*) AS baskets, avg(spend) AS mean_spend, median(spend) AS median_spend,
    avg(items) AS mean_size, avg(loyal::INTEGER) AS loyalty_rate
FROM (
    SELECT store_id,
        coalesce(sum(if(isnan(total_net_spend_amt), NULL, total_net_spend_amt)), 0) AS spend,
        count(DISTINCT tpnd) AS items,
        count(*) FILTER (cc_flag = 'cc') > 0 AS loyal
    FROM (SELECT DISTINCT * FROM till_lines)
    WHERE store_id IS NOT NULL AND transaction_uid IS NOT NULL
    GROUP BY store_id, transaction_uid
)
GROUP BY store_id
