-- The profile of each stocked store.
-- uses: typed_stock
WITH stocked AS (
    SELECT location AS store_id,
        first(format_desc ORDER BY row_no) FILTER (format_desc IS NOT NULL) AS format_desc,
        first(region ORDER BY row_no) FILTER (region IS NOT NULL) AS region,
        median(avg_daily_sales_365) AS median_daily_sales,
        median(lasted_price) AS median_price,
        count(DISTINCT item) AS unique_items
    FROM typed_stock
    WHERE location IS NOT NULL
    GROUP BY location
),
sold AS (
    SELECT store_id,
        avg(if(isnan(total_net_spend_amt), NULL, total_net_spend_amt)) AS avg_basket,
        count(*) FILTER (cc_flag = 'cc') / count(*) AS loyalty_rate,
        count(transaction_uid) AS txn_count
    FROM till_lines
    GROUP BY store_id
)
SELECT store_id, format_desc, region,
    CASE format_desc WHEN 'HYPERMARKET' THEN 0 WHEN 'MINI SUPERMARKET' THEN 2 ELSE 1 END
        AS format_code,
    median_daily_sales, median_price, unique_items, avg_basket, loyalty_rate,
    coalesce(txn_count, 0) AS txn_count
FROM stocked
LEFT JOIN sold USING (store_id)
