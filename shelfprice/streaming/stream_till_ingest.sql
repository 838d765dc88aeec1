-- The distinct till lines counted by day of arrival and status.
SELECT received_at::DATE AS received_date,
    CASE
        WHEN tpnd IS NULL THEN 'no_item'
        WHEN store_id IS NULL THEN 'no_store'
        WHEN sold_at IS NULL THEN 'no_time'
        WHEN total_net_spend_amt IS NULL OR isnan(total_net_spend_amt) THEN 'no_amount'
        ELSE 'accepted'
    END AS status,
    count(*) AS line_count,
    count(*) FILTER (received_at > sold_at + INTERVAL 24 HOUR) AS late_lines
FROM (SELECT DISTINCT * FROM till_lines)
GROUP BY ALL
