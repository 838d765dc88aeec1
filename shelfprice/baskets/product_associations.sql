-- The pairs of items that share at least five baskets.
-- uses: basket_contents
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_contents
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
    count(*) * (SELECT count(DISTINCT basket) FROM basket_contents) / (a.baskets * b.baskets)
        AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 5
