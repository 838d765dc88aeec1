-- Totals of the transaction log per store and day.
SELECT store_id, sold_at::DATE AS sale_date,
    count(*) AS line_count,
    count(DISTINCT transaction_uid) AS baskets,
    count(DISTINCT tpnd) AS distinct_items,
    count(*) FILTER (cc_flag = 'cc') AS loyalty_lines,
    count(*) FILTER (discount_amt > 0 AND NOT isnan(discount_amt)) AS discounted_lines,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS paid,
    coalesce(sum(-amount) FILTER (amount < 0), 0) AS refunded
FROM (SELECT *, if(isnan(total_net_spend_amt), NULL, total_net_spend_amt) AS amount FROM till_lines)
GROUP BY ALL
