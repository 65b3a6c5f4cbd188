SELECT request_id, verdict, side / 1e6 AS used_step, n_cols, n_rows
FROM arguments WHERE request_id IS NOT NULL
