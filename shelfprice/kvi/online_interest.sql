-- The web shop's figures for each catalog item.
WITH reports AS (
    SELECT DISTINCT * FROM online_signals
),
traffic AS (
    SELECT item,
        sum(impressions) FILTER (click_throughs IS NOT NULL)::BIGINT AS shown,
        sum(click_throughs) FILTER (impressions IS NOT NULL)::BIGINT AS clicked,
        median(search_rank::DOUBLE) AS median_search_rank
    FROM reports
    GROUP BY item
),
ratings AS (
    SELECT item, count(*) AS rated, avg(stars) AS mean_stars
    FROM (SELECT item, unnest(review_stars) AS stars FROM reports)
    WHERE stars BETWEEN 1 AND 5
    GROUP BY item
)
SELECT item, section_name, coalesce(shown, 0) AS impressions,
    coalesce(clicked, 0) AS click_throughs,
    CASE WHEN shown > 0 THEN clicked / shown END AS click_rate,
    median_search_rank, coalesce(rated, 0) AS reviews, mean_stars,
    rank() OVER (PARTITION BY section_name ORDER BY coalesce(clicked, 0) DESC) AS interest_rank
FROM product_catalog
LEFT JOIN traffic USING (item)
LEFT JOIN ratings USING (item)
