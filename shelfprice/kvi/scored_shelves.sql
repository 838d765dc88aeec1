-- The first scored row for each known item and store.
-- uses: scored_rows
SELECT * FROM scored_rows WHERE is_first AND on_shelf
