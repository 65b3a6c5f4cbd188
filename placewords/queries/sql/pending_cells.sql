SELECT run_id, cell_id, tlx, tly, brx, bry, count(*) OVER (PARTITION BY run_id) AS n_pending
FROM grid_cells ANTI JOIN computed_cells USING (run_id, cell_id)
WHERE run_id IS NOT NULL
