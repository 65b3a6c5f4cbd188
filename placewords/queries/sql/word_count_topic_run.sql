WITH found AS (
    SELECT line_id, (x > 25)::int + (x > 40)::int + (x > 55)::int AS cell_col,
        (y < 75)::int + (y < 60)::int + (y < 45)::int AS cell_row,
        unnest(string_split(lower(regexp_replace(payload, '[^A-Za-z0-9 |'']', '', 'g')), ' ')) term
    FROM csv_records WHERE origin = 'corpus' AND x BETWEEN 10 AND 70 AND y BETWEEN 30 AND 90
),
counts AS (
    SELECT cell_row, cell_col, term, count(*) AS n, list(line_id) AS holders
    FROM found WHERE term NOT IN (SELECT unnest(words) FROM dropped_words) GROUP BY ALL
)
SELECT cell_row * 4 + cell_col AS cell_id,
    10e0 + 15 * cell_col AS tlx, 90e0 - 15 * cell_row AS tly, tlx + 15 AS brx, tly - 15 AS bry,
    len(list_distinct(flatten(list(holders)))) AS n_docs,
    array_to_string(list(term ORDER BY n DESC, term)[:5], '; ') AS labels
FROM counts GROUP BY cell_row, cell_col
