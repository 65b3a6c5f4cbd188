WITH members AS (
    SELECT run_id, cell_id, k, terms, loaded_at > saved_at AS is_new
    FROM saved_cells JOIN documents_with_terms USING (dataset_id)
    WHERE (x > tlx OR owns_left AND x = tlx) AND x <= brx
        AND (y < tly OR owns_top AND y = tly) AND y >= bry
),
counts AS (
    SELECT run_id, cell_id, k, term, count(*) AS n
    FROM (SELECT *, unnest(terms) AS term FROM members) GROUP BY ALL
),
recounted AS (
    SELECT run_id, cell_id, list(term ORDER BY n DESC, term)[:greatest(k, 0)] AS top
    FROM counts GROUP BY run_id, cell_id, k
)
SELECT run_id, cell_id, count(*) AS n_docs, count(*) FILTER (is_new) AS n_new,
    coalesce(array_to_string(any_value(top), '; '), '') AS labels
FROM members LEFT JOIN recounted USING (run_id, cell_id)
GROUP BY run_id, cell_id HAVING n_new > 0
