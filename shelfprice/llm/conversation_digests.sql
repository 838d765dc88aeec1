-- What each conversation's formatted text and loss mask must read back as.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
placed AS (
    SELECT *, row_number() OVER in_order AS place,
        role IS DISTINCT FROM lag(role) OVER in_order AS opens,
        len(regexp_extract_all(text, '<\\*(turn|text|more|/turn)>')) AS escapes
    FROM turns
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS lines,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS loss,
        sum(length(text) + escapes + if(opens, 20 + length(role), 6)) AS formatted_chars,
        count_if(opens) AS n_blocks
    FROM placed
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256, formatted_chars::BIGINT AS formatted_chars,
    n_blocks::BIGINT AS n_blocks
FROM joined
