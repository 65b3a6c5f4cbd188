WITH finished AS (
    SELECT run_id FROM grid_cells LEFT JOIN saved_cells USING (run_id, cell_id)
    GROUP BY run_id HAVING count(*) = count(entry_id)
),
chosen AS (
    SELECT request_id, arg_max(run_id, (run.started_at, run_id)) AS run_id
    FROM requests AS ask JOIN runs AS run USING (dataset_id, k, tlx, tly, brx, bry, side)
    WHERE ask.recomputation <> 0 AND run_id IN (SELECT run_id FROM finished)
    GROUP BY request_id
)
SELECT chosen.request_id, cell_id, run_id, cell.tlx, cell.tly, cell.brx, cell.bry,
    coalesce(array_to_string(labels, '; '), '') AS labels
FROM chosen JOIN grid_cells AS cell USING (run_id) JOIN saved_cells USING (run_id, cell_id)
