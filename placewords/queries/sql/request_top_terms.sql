WITH lowest_cells AS (
    SELECT request_id, k, doc_id, min(cell_id) AS cell_id, any_value(terms) AS terms
    FROM grid_cells JOIN documents_with_terms USING (dataset_id)
    WHERE request_id IS NOT NULL AND x BETWEEN tlx AND brx AND y BETWEEN bry AND tly
    GROUP BY ALL
)
SELECT request_id, cell_id,
    row_number() OVER (PARTITION BY request_id, cell_id ORDER BY count(*) DESC, term) AS term_rank,
    term, count(*) AS term_count
FROM (SELECT request_id, k, cell_id, unnest(terms) AS term FROM lowest_cells)
GROUP BY request_id, k, cell_id, term
QUALIFY term_rank <= k
