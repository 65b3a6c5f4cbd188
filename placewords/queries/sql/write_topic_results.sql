SELECT run_id, cell_id, concat_ws(', ', tlx, tly, brx, bry, array_to_string(labels, '; ')) AS line
FROM saved_cells WHERE len(labels) > 0
