-- Basket context and repeat buying per item.
-- uses: sales
WITH used AS (
    SELECT * FROM sales WHERE transaction_uid IS NOT NULL
),
shares AS (
    SELECT tpnd, count(*) OVER basket = 1 AS alone, sum(spend) / sum(sum(spend)) OVER basket AS part
    FROM used
    GROUP BY transaction_uid, tpnd
    WINDOW basket AS (PARTITION BY transaction_uid)
),
context AS (
    SELECT tpnd, count(*) AS baskets, avg(alone::INTEGER) AS solo_share,
        avg(part) AS mean_spend_share
    FROM shares
    GROUP BY tpnd
),
gaps AS (
    SELECT tpnd, customer_id,
        sale_date - lag(sale_date) OVER (PARTITION BY tpnd, customer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT tpnd, customer_id, sale_date FROM used WHERE customer_id IS NOT NULL)
)
SELECT context.*, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    median(gap::DOUBLE) AS median_gap_days
FROM context
LEFT JOIN gaps USING (tpnd)
GROUP BY ALL
