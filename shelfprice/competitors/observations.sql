-- The usable rival prices, each once.
SELECT DISTINCT * FROM competitor_prices
WHERE competitor IS NOT NULL AND item IS NOT NULL AND region IS NOT NULL
    AND price > 0 AND NOT isnan(price)
