-- Each language's 2,000 most cohesive phrases of two to five words that occur 100 times or more.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest(flatten(
            [[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)] FOR size IN range(1, 6)]
        )) AS words
        FROM pieces
    )
    GROUP BY ALL
    HAVING f >= 100
),
totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
),
candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = c.lang AND longer.a >= c.a AND longer.phrase <> c.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
),
scored AS (
    SELECT c.lang, phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY 1 = row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
