-- Each document's log10 probability under smoothed word counts. It needs a table `training`, which
-- lists the doc_id of the documents to count.
-- uses: document_words
WITH tokens AS (
    SELECT doc_id,
        translate(unnest(words || [' ']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS token
    FROM document_words
),
counts AS (
    SELECT token, count(*) AS n FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(coalesce(n, 0) + 0.1e0))
        - count(*) * (SELECT log10(coalesce(sum(n), 0) + 0.1e0 * (count(*) + 1)) FROM counts)
        AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id
