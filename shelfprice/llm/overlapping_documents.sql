-- Each document's component under links of 90% Jaccard similarity between three-word shingles.
-- uses: document_words
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        translate(array_to_string(words[i:i + 2], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz')
        FOR i IN range(1, 1 + greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM document_words
),
members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members one
    JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS partner FROM sets
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(partner) AS component_id,
    count(*) AS component_size
FROM sets
JOIN reached USING (doc_id)
GROUP BY doc_id
