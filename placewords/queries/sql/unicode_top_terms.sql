WITH unicode_terms AS (
    SELECT cell_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}'']+')) AS term
    FROM placed WHERE side = 12.5
)
SELECT cell_id, row_number() OVER (PARTITION BY cell_id ORDER BY count(*) DESC, term) AS term_rank,
    term, count(*) AS term_count
FROM unicode_terms
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY cell_id, term
QUALIFY term_rank <= 10
