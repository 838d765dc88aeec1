-- One observation per rival, item, region and moment, with its neighbours in time.
-- uses: observations
SELECT *, lag(price) OVER offer AS old_price, lead(observed_at) OVER offer AS replaced_at
FROM (
    SELECT * FROM observations
    QUALIFY observation_id
        = max(observation_id) OVER (PARTITION BY competitor, item, region, observed_at)
)
WINDOW offer AS (PARTITION BY competitor, item, region ORDER BY observed_at)
