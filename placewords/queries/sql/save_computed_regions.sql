SELECT run_id, run.dataset_id, run.k, run.tlx, run.tly, run.brx, run.bry, count(cell_id) AS n_cells,
    coalesce(array_to_string(flatten(list(labels ORDER BY cell_id)), '; '), '') AS labels
FROM runs AS run LEFT JOIN saved_cells USING (run_id)
GROUP BY 1, 2, 3, 4, 5, 6, 7
