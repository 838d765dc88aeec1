-- The scores after all till lines.
-- uses: kvi_scores
SELECT row_no, item, location, store_cluster_id, kvi_score, kvi_tier FROM kvi_scores
