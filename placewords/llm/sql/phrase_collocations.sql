-- Each language's 2,000 strongest phrases of two or three words.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
),
counts AS (
    SELECT lang, words, count(*)::HUGEINT AS f
    FROM (
        SELECT lang,
               unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
        FROM pieces, range(1, 4) AS widths(width))
    GROUP BY ALL
),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 10),
hosts AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM hosts h WHERE h.lang = c.lang AND h.words = c.words AND 100 * h.f >= 50 * c.f)
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r,
           1000000 * c.f * c.f // (head.f * rest.f) AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n,
       score::BIGINT AS score
FROM scored
JOIN (SELECT lang, sum(f) AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
