-- Prices for thinly sold items from their closest well-sold comparables.
-- uses: sales, tag_similarities
WITH items AS (
    SELECT item, pack.unit AS pack_unit, if(isnan(pack.amount), NULL, pack.amount) AS amount,
        count(tpnd) AS sale_count, sum(spend) / sum(quantity) AS paid_price
    FROM product_catalog
    LEFT JOIN sales ON tpnd = item
    GROUP BY ALL
),
matches AS (
    SELECT t.item, other, similarity, rich.paid_price / rich.amount AS rate,
        row_number() OVER (PARTITION BY t.item ORDER BY similarity DESC, other) AS place
    FROM tag_similarities t
    JOIN items thin ON thin.item = t.item
    JOIN items rich ON rich.item = other
    WHERE same_subclass AND thin.pack_unit = rich.pack_unit
        AND thin.amount > 0 AND rich.amount > 0 AND rich.sale_count >= 20
    QUALIFY place <= 5
)
SELECT item, sale_count, count(other)::INTEGER AS comparables,
    arg_min(other, place) AS best_comparable,
    amount * sum(similarity * rate) / sum(similarity) AS introductory_price
FROM items
LEFT JOIN matches USING (item)
WHERE sale_count < 20
GROUP BY item, sale_count, amount
