-- Each store's ten largest relative changes.
-- uses: priced_rows
SELECT location, item,
    row_number() OVER (PARTITION BY location ORDER BY abs(change_share) DESC, kvi_score DESC, item)
        ::INTEGER AS move_rank,
    kvi_score, current_price, recommended_price, change_share, trigger_reason
FROM (
    SELECT *, (recommended_price - current_price) / current_price AS change_share FROM priced_rows
)
WHERE on_shelf AND recommended_price <> current_price
QUALIFY move_rank <= 10
