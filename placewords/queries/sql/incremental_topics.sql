WITH cells AS (
    SELECT request_id, asked.cell_id, dataset_id, k, tlx, tly, brx, bry, owns_left, owns_top,
        topics, entry_id IS NOT NULL AND coalesce(recomputation, 0) <> 0 AS reused
    FROM grid_cells AS asked
    LEFT JOIN distinct_cells USING (dataset_id, k, tlx, tly, brx, bry, owns_left, owns_top)
    WHERE request_id IS NOT NULL
),
found AS (
    SELECT request_id, cell_id, k, unnest(terms) AS term
    FROM cells JOIN documents_with_terms USING (dataset_id)
    WHERE NOT reused AND (x > tlx OR owns_left AND x = tlx) AND x <= brx
        AND (y < tly OR owns_top AND y = tly) AND y >= bry
)
SELECT request_id, cell_id, row_number() OVER (cell ORDER BY count(*) DESC, term) - 1 AS topic_id,
    false AS reused, term AS label, count(*) / sum(count(*)) OVER cell AS weight
FROM found GROUP BY request_id, cell_id, k, term
WINDOW cell AS (PARTITION BY request_id, cell_id)
QUALIFY topic_id < k
UNION ALL BY NAME
SELECT request_id, cell_id, reused, unnest(topics, max_depth := 2) FROM cells WHERE reused
