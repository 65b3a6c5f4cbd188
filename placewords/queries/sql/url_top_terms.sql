WITH visited_terms AS (
    SELECT cell_id, unnest(string_split(
        lower(regexp_replace(spaced_text, '[^A-Za-z0-9 |'']', '', 'g')), ' ')) AS term
    FROM visits JOIN map_cells USING (x, y) JOIN pages USING (url)
    WHERE side = 12.5
)
SELECT cell_id, row_number() OVER (PARTITION BY cell_id ORDER BY count(*) DESC, term) AS term_rank,
    term, count(*) AS term_count
FROM visited_terms
WHERE term NOT IN (SELECT unnest(words) FROM dropped_words)
GROUP BY cell_id, term
QUALIFY term_rank <= 5
