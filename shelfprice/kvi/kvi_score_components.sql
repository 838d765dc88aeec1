-- The parts of each stock row's score.
-- uses: scored_rows
SELECT row_no, item, location, store_cluster_id, f AS purchase_freq, d AS discount_rate,
    sv AS velocity_score, sc AS customer_breadth_score, sf AS purchase_frequency_score,
    sd AS discount_inv_score, existing_kvi_bonus
FROM scored_rows
