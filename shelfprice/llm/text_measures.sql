-- The measures of the quality rules that need no language model.
-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first_word,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS members
    FROM document_words
),
recurring AS (
    SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, members) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(first_word, first_word + 3)) AS covered FROM recurring)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined
LEFT JOIN repeats USING (doc_id)
