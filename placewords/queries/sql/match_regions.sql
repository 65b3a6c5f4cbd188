SELECT request_id, count(*) AS n_runs, arg_max(run_id, (run.started_at, run_id)) AS run_id,
    bool_or(ask.side = run.side) AS same_grid
FROM requests AS ask JOIN runs AS run USING (dataset_id, k, tlx, tly, brx, bry)
GROUP BY request_id
