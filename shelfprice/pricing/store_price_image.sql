-- Each store's weighted price level against the chain's median prices.
-- uses: priced_rows
SELECT location, count(*) AS priced_items,
    100 * sum(weight * current_price / chain_price) / nullif(sum(weight), 0) AS current_index,
    100 * sum(weight * recommended_price / chain_price) / nullif(sum(weight), 0)
        AS recommended_index
FROM (
    SELECT *, kvi_score * units AS weight,
        median(current_price) OVER (PARTITION BY item) AS chain_price
    FROM priced_rows
    WHERE on_shelf
)
GROUP BY location
