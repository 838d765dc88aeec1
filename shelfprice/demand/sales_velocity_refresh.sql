-- Daily averages per item and store in the year before 2026-04-01.
-- uses: sales
WITH used AS (
    SELECT *, DATE '2026-04-01' - sale_date AS age
    FROM sales
    WHERE store_id IS NOT NULL AND age BETWEEN 1 AND 365
),
averages AS (
    SELECT tpnd, store_id,
        coalesce(sum(quantity) FILTER (age <= 91), 0) / 91 AS avg_daily_sales_13wk,
        sum(quantity) / (SELECT max(age) FROM used) AS avg_daily_sales_365,
        count(DISTINCT customer_id) AS unique_customer
    FROM used
    GROUP BY tpnd, store_id
)
SELECT *, 0.6e0 * avg_daily_sales_13wk + 0.4e0 * avg_daily_sales_365 AS velocity_combined,
    (avg_daily_sales_13wk - avg_daily_sales_365) / avg_daily_sales_365 AS velocity_trend
FROM averages
